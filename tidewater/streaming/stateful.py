"""Stateful stream operators built on ``applyInPandasWithState``.

Rows reach a key's state function in arrival order and in several micro-batches. The
operators that need event-time order share one idea: a per-key *reorder buffer* holds rows
until the watermark passes them, then releases them sorted by ``(t, tie)``; only the tail an
operator needs (the last released row, or the events of the last span) stays in state. An
event-time timeout is armed at the earliest pending time, so idle keys drain and their
state is removed. Work inside a call is vectorized with pandas / numpy.

Late rows (event time at or before the watermark when they arrive) are dropped by Spark
before the state function, as for any watermarked stateful operator.
"""

from __future__ import annotations

import sys
import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.util import floor_div

# State functions and their helpers travel to the Python workers by value, so executors
# need only pyspark, pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NO_WATERMARK = -(1 << 62)


def _quiet() -> None:
    # pyspark's state serializer concatenates our batches with pandas and warns about all-null columns
    warnings.filterwarnings("ignore", "The behavior of DataFrame concatenation", FutureWarning)


def _key_type(df: DataFrame, key: str) -> str:
    return df.schema[key].dataType.simpleString()


def _concat(frames: list[pd.DataFrame], columns: list[str]) -> pd.DataFrame:
    frames = [f for f in frames if len(f)]
    if not frames:
        return pd.DataFrame({c: [] for c in columns})
    return pd.concat(frames, ignore_index=True)


# ---------------------------------------------------------------- keys and rows as arrays

#: Rows of a result that are packed into one, and packed ones that are opened at once.
_PACK = 256
_PACKED = "names array<string>, lowest int, rows binary"


def _keyed_groups(df: DataFrame, key: str, columns: list[str], key_groups: int):
    """``columns`` grouped by hash groups of ``key``, which is text inside the state functions."""
    group = F.pmod(F.xxhash64(key), F.lit(key_groups)).alias("_tw_group")
    return df.select(group, F.col(key).cast("string").alias(key), *columns).groupBy("_tw_group")


def _numbers_of(keys: pd.Series, known: dict) -> np.ndarray:
    """The number of each key in ``known``, which takes in new ones; null is a key, too."""
    codes, found = pd.factorize(keys, use_na_sentinel=False)
    numbers = [known.setdefault(None if k is None or k != k else k, len(known)) for k in found]
    return np.asarray(numbers, "int32")[codes]


def _rows_of(batches: Iterator[pd.DataFrame], key: str, columns: list[str], value: str, known: dict, kind: np.dtype) -> np.ndarray:
    """Rows of ``kind``: the key's number, the integer ``columns``, the value and whether there is one."""
    found = [np.zeros(0, kind)]
    for b in batches:
        rows = np.zeros(len(b), kind)
        rows["key"] = _numbers_of(b[key], known)
        for c in columns:
            rows[c] = b[c].to_numpy(dtype="int64")
        rows["there"] = b[value].notna()
        rows["value"] = b[value].fillna(0).to_numpy(dtype="int64")
        found.append(rows)
    return np.concatenate(found)


def _key_starts(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted key numbers, whether each row is its key's first one, and the place of that first one."""
    first = np.r_[True, numbers[1:] != numbers[:-1]][: len(numbers)]
    return first, np.flatnonzero(first)[np.cumsum(first) - 1]


def _grown(stored: np.ndarray, size: int) -> np.ndarray:
    return np.concatenate([stored, np.zeros(size - len(stored), stored.dtype)])


def _packed(rows: np.ndarray, names: list) -> pd.DataFrame:
    """``rows``, sorted by key number, as few rows of bytes, since each row of a state function's result costs much time."""
    cuts = range(0, len(rows), _PACK)
    lowest = rows["key"][::_PACK].tolist()
    highest = rows["key"][[min(c + _PACK, len(rows)) - 1 for c in cuts]].tolist() if lowest else []
    return pd.DataFrame(
        {
            "names": [names[a : b + 1] for a, b in zip(lowest, highest)],
            "lowest": np.asarray(lowest, "int32"),
            "rows": [rows[c : c + _PACK].tobytes() for c in cuts],
        }
    )


def _opened(packed: DataFrame, kind: np.dtype, key: str, schema: str, there: dict[str, str]) -> DataFrame:
    """The rows that ``_packed`` packed, with the columns of ``schema``; ``there`` names the field that says whether a column has a value."""
    columns = [c.split()[0] for c in schema.split(", ")]

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _PACK):
                names, lowest, data = batch.slice(at, _PACK).columns
                data = data.to_pylist()
                rows = np.frombuffer(b"".join(data), kind)
                before = names.offsets.to_numpy()[:-1] - names.offsets[0].as_py() - lowest.to_numpy()
                place = rows["key"] + np.repeat(before, [len(d) // kind.itemsize for d in data])
                arrays = [
                    names.flatten().take(pa.array(place))
                    if c == key
                    else pa.array(np.ascontiguousarray(rows[c]), mask=~rows[there[c]] if c in there else None)
                    for c in columns
                ]
                yield pa.RecordBatch.from_arrays(arrays, columns)

    return packed.mapInArrow(opened, schema)


# ---------------------------------------------------------------- running-sum changelog


def changelog_stream(df: DataFrame, key: str, order: str, value: str = "vc", key_groups: int = 256) -> DataFrame:
    """Retract/add changelog of the running sum of ``value`` per key (see ``operators.changelog``).

    Rows arrive in ``order`` across micro-batches; within a batch a key's rows are sorted by
    ``order``. State per group of keys: each key's current sum, and whether it has one. Many keys
    are worked on in one call, as packed numbers; ``key_groups`` must stay the same for a checkpoint.
    """
    out_schema = f"{key} string, {order} bigint, n int, is_add boolean, vc_sum bigint"
    row = np.dtype([("key", "i4"), (order, "i8"), ("value", "i8"), ("there", "?")])
    total = np.dtype([("sum", "i8"), ("there", "?")])
    change = np.dtype([("key", "i4"), (order, "i8"), ("n", "i4"), ("is_add", "?"), ("vc_sum", "i8"), ("there", "?")])

    def step(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        _quiet()
        names, stored = state.get if state.exists else ([], b"")
        known = {k: i for i, k in enumerate(names)}
        rows = _rows_of(batches, key, [order], value, known, row)
        if not len(rows):
            return
        rows = rows[np.lexsort((rows[order], rows["key"]))]
        totals = _grown(np.frombuffer(stored, total), len(known))
        first, start = _key_starts(rows["key"])
        before = totals[rows["key"]]
        run, valued = np.cumsum(rows["value"]), np.cumsum(rows["there"])
        run += before["sum"] - (run - rows["value"])[start]
        valued += before["there"] - (valued - rows["there"])[start]
        new = first & (rows["key"] >= len(names))
        was_valued = valued - rows["there"] > 0
        changed = ~new & ((rows["value"] != 0) | (was_valued != (valued > 0)))
        last = np.append(first[1:], True)
        totals["sum"][rows["key"][last]], totals["there"][rows["key"][last]] = run[last], valued[last] > 0
        state.update((list(known), totals.tobytes()))
        emitted = np.flatnonzero(new | changed)
        place = np.repeat(emitted, np.where(new[emitted], 1, 2))
        out = np.zeros(len(place), change)
        second = np.r_[False, place[1:] == place[:-1]][: len(place)]
        added = second | new[place]
        out["key"], out[order], out["n"], out["is_add"] = rows["key"][place], rows[order][place], 1 + second, added
        out["vc_sum"] = run[place] - np.where(added, 0, rows["value"][place])
        out["there"] = np.where(added, valued[place] > 0, was_valued[place])
        yield _packed(out, list(known))

    changes = _keyed_groups(df, key, [order, value], key_groups).applyInPandasWithState(
        step, _PACKED, "names array<string>, totals binary", "append", GroupStateTimeout.NoTimeout
    )
    return _opened(changes, change, key, out_schema, {"vc_sum": "there"}).withColumn(key, F.col(key).cast(df.schema[key].dataType))


# ---------------------------------------------------------------- row frame


def row_frame_stream(df: DataFrame, key: str, t: str, t_ms: str, tie: str, value: str, delay: str, key_groups: int = 256) -> DataFrame:
    """Count and sum of ``value`` over each row and its key's previous row in ``(t, tie)`` order.

    ``t`` is the watermarked event-time column and ``t_ms`` the same time in epoch ms. Rows
    are released once the watermark passes them; the last released value per key stays in
    state as the next row's predecessor. Output: ``tie, key, value, cnt, vc_sum``.

    State is kept per group of keys, as packed numbers: the waiting rows and each key's last value.
    ``key_groups`` must stay the same for a checkpoint.
    """
    out_schema = f"{tie} bigint, {key} string, {value} int, cnt bigint, vc_sum bigint"
    row = np.dtype([("key", "i4"), (t_ms, "i8"), (tie, "i8"), ("value", "i4"), ("there", "?")])
    level = np.dtype([("value", "i4"), ("there", "?")])
    frame = np.dtype([("key", "i4"), (tie, "i8"), (value, "i4"), ("there", "?"), ("cnt", "i8"), ("vc_sum", "i8"), ("any", "?")])

    def step(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        _quiet()
        wm = state.getCurrentWatermarkMs()
        names, waiting, stored = state.get if state.exists else ([], b"", b"")
        known = {k: i for i, k in enumerate(names)}
        rows = np.concatenate([np.frombuffer(waiting, row), _rows_of(batches, key, [t_ms, tie], value, known, row)])
        ready = rows[t_ms] <= wm
        rest, rows = rows[~ready], rows[ready]
        rows = rows[np.lexsort((rows[tie], rows[t_ms], rows["key"]))]
        levels = _grown(np.frombuffer(stored, level), len(known))
        first, _ = _key_starts(rows["key"])
        before = np.zeros(len(rows), level)
        for name in level.names:
            before[name][1:] = rows[name][:-1]
        before[first] = levels[rows["key"][first]]
        last = np.append(first[1:], True)[: len(rows)]
        for name in level.names:
            levels[name][rows["key"][last]] = rows[name][last]
        state.update((list(known), rest.tobytes(), levels.tobytes()))
        if len(rest):
            state.setTimeoutTimestamp(int(rest[t_ms].min()))
        out = np.zeros(len(rows), frame)
        out["key"], out[tie], out[value], out["there"] = rows["key"], rows[tie], rows["value"], rows["there"]
        out["cnt"] = rows["there"].astype("int64") + before["there"]
        out["vc_sum"] = rows["value"].astype("int64") + before["value"]
        out["any"] = out["cnt"] > 0
        yield _packed(out, list(known))

    framed = _keyed_groups(df.withWatermark(t, delay), key, [t, t_ms, tie, value], key_groups).applyInPandasWithState(
        step, _PACKED, "names array<string>, waiting binary, levels binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    opened = _opened(framed, frame, key, out_schema, {value: "there", "vc_sum": "any"})
    return opened.withColumn(key, F.col(key).cast(df.schema[key].dataType))


# ---------------------------------------------------------------- many keys per group


def _grouped(df: DataFrame, key: str, t_seconds: str, block: int, span: int, context_from: str, key_groups: int) -> DataFrame:
    """Add ``_tw_group`` (a hash group of keys), ``_tw_bucket`` (``t div block``) and ``_tw_ctx``.

    A state function call then handles many keys of one time bucket at once. Rows near a bucket
    edge are copied into the neighbour as context: with ``context_from="before"`` those of the last
    ``span`` seconds into the next bucket, with ``"after"`` those of the first ``span`` seconds
    into the previous one. Rules that look at most ``span`` seconds back or ahead see all they need.
    """
    if span > block:
        raise ValueError("span must not exceed the bucket length")
    bucket = floor_div(F.col(t_seconds), block)
    offset = F.col(t_seconds) - bucket * F.lit(block)
    near, neighbour = (offset >= block - span, bucket + 1) if context_from == "before" else (offset < span, bucket - 1)
    entry = lambda b, ctx: F.struct(b.alias("_tw_bucket"), F.lit(ctx).alias("_tw_ctx"))
    places = F.when(near, F.array(entry(bucket, False), entry(neighbour, True))).otherwise(F.array(entry(bucket, False)))
    group = F.pmod(F.xxhash64(key), F.lit(key_groups)).alias("_tw_group")
    return df.select("*", group, F.inline(places))


def _with_state(columns: dict[str, str], batches: Iterator[pd.DataFrame], stored: bytes | None) -> pd.DataFrame:
    """Buffered rows of the state, then new ones, as one frame of ``columns`` (name to pandas dtype)."""
    frames = [pa.ipc.open_stream(stored).read_pandas(integer_object_nulls=True)] if stored else []
    rows = _concat([*frames, *(b.reindex(columns=list(columns)) for b in batches)], list(columns))
    for name, kind in columns.items():
        if kind == "bool":
            rows[name] = rows[name].astype("boolean").fillna(False)
    return rows.astype(columns)


def _stored(rows: pd.DataFrame) -> bytes:
    """``rows`` as an Arrow stream, which Spark passes on whole; it would convert arrays value by value."""
    table, out = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as stream:
        stream.write_table(table)
    return out.getvalue().to_pybytes()


# ---------------------------------------------------------------- adjacent pairs


def pairs_stream(
    df: DataFrame,
    key: str,
    t: str,
    t_seconds: str,
    tie: str,
    first: str,
    second: str,
    within: int,
    keep: list[str],
    delay: str,
    block_seconds: int = 86400,
    key_groups: int = 32,
) -> DataFrame:
    """First events of adjacent pairs ``(e1, e2)`` per key with ``first(e1)``, ``second(e2)``, ``t2 - t1 < within``.

    ``first`` and ``second`` are boolean columns, ``t_seconds`` the integer event time and
    ``t`` its watermarked timestamp. State is kept per group of keys and time bucket (a day by
    default). Events are released in ``(t, tie)`` order once the watermark passes them; a key's
    last released event stays for ``within`` seconds as the next one's predecessor. A pair is
    reported by the bucket of its second event. ``keep`` lists the output columns: ``tie``
    (bigint), ``key`` and string columns of the event.
    """
    texts = [c for c in keep if c not in (tie, key)]
    columns = {key: "object", t_seconds: "int64", tie: "int64", first: "bool", second: "bool", "_tw_ctx": "bool", "_tw_done": "bool"}
    columns |= dict.fromkeys(texts, "object")
    out_schema = ", ".join(f"{c} {'bigint' if c == tie else _key_type(df, key) if c == key else 'string'}" for c in keep)

    def step(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        _quiet()
        wm = state.getCurrentWatermarkMs()
        rows = _with_state(columns, batches, state.get[0] if state.exists else None)
        user, time = pd.factorize(rows[key])[0], rows[t_seconds].to_numpy()
        order = np.lexsort((rows[tie].to_numpy(), time, user))
        rows, user, time = rows.iloc[order], user[order], time[order]
        ready = time * 1000 <= wm
        released, who, when = rows[ready], user[ready], time[ready]
        same = who[:-1] == who[1:]
        fresh = ~(released["_tw_done"] | released["_tw_ctx"]).to_numpy()[1:]
        hit = same & fresh & released[first].to_numpy()[:-1] & released[second].to_numpy()[1:] & (when[1:] - when[:-1] < within)
        if hit.any():
            yield released[:-1][hit][keep]
        # a key's last released event may still pair with one to come
        last = np.r_[~same, True][: len(who)] & ((when + within) * 1000 > wm)
        rest = pd.concat([released[last].assign(_tw_done=True), rows[~ready]])
        if not len(rest):
            state.remove()
            return
        state.update((_stored(rest),))
        waiting = time[~ready]
        state.setTimeoutTimestamp(int(waiting.min()) * 1000 if len(waiting) else int(when[last].max() + within) * 1000)

    cols = list(dict.fromkeys([key, t, t_seconds, tie, first, second, *texts]))
    grouped = _grouped(df.withWatermark(t, delay).select(*cols), key, t_seconds, block_seconds, within, "before", key_groups)
    return grouped.groupBy("_tw_group", "_tw_bucket").applyInPandasWithState(
        step, out_schema, "rows binary", "append", GroupStateTimeout.EventTimeTimeout
    )


# ---------------------------------------------------------------- failure alerts


def alerts_stream(
    df: DataFrame,
    key: str,
    t: str,
    t_seconds: str,
    failure: str,
    success: str,
    n: int,
    within: int,
    delay: str,
    block_seconds: int = 86400,
    key_groups: int = 32,
) -> DataFrame:
    """Alerts ``key, first_fail_time, alert_time, failures`` from event-time timers.

    A failure at ``t0`` arms a timer at ``t0 + within``. When the watermark passes it, the
    alert is raised if ``[t0, t0 + within)`` holds at least ``n`` failures and no success.
    State is kept per group of keys and time bucket; a bucket also sees the events of the first
    ``within`` seconds of the next one, which completes every span that starts inside it.
    A group keeps only the events of the last ``within`` seconds and those to come, and the
    watermark already evaluated.
    """
    columns = {key: "object", t_seconds: "int64", failure: "bool", success: "bool", "_tw_ctx": "bool"}
    out_schema = f"{key} {_key_type(df, key)}, first_fail_time timestamp, alert_time timestamp, failures bigint"

    def step(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        _quiet()
        wm = state.getCurrentWatermarkMs()
        stored, done = state.get if state.exists else (None, _NO_WATERMARK)
        rows = _with_state(columns, batches, stored)
        if not len(rows):
            state.remove()
            return
        user, names = pd.factorize(rows[key])
        time = rows[t_seconds].to_numpy()
        start = int(time.min())
        width = int(time.max()) - start + within + 1  # each key's times get a range of their own
        place = user * width + (time - start)
        order = np.argsort(place, kind="stable")
        rows, place, time = rows.iloc[order], place[order], time[order]
        failed, passed = rows[failure].to_numpy(), rows[success].to_numpy()
        own = failed & ~rows["_tw_ctx"].to_numpy()
        due = (time + within) * 1000
        ends = np.unique(place[own & (due > done) & (due <= wm)])
        lo, hi = np.searchsorted(place, ends), np.searchsorted(place, ends + within)
        failures, successes = (np.r_[0, np.cumsum(flag)] for flag in (failed, passed))
        count = failures[hi] - failures[lo]
        hit = (count >= n) & (successes[hi] == successes[lo])
        if hit.any():
            t0 = ends[hit] % width + start
            yield pd.DataFrame(
                {
                    key: np.asarray(names, dtype=object)[ends[hit] // width],
                    "first_fail_time": pd.to_datetime(t0, unit="s", utc=True),
                    "alert_time": pd.to_datetime(t0 + within, unit="s", utc=True),
                    "failures": count[hit].astype("int64"),
                }
            )
        kept = due > wm
        if not kept.any():
            state.remove()
            return
        state.update((_stored(rows[kept]), int(max(wm, done))))
        pending = due[kept & own]
        state.setTimeoutTimestamp(int(pending.min() if len(pending) else due.max()))

    cols = [key, t, t_seconds, failure, success]
    grouped = _grouped(df.withWatermark(t, delay).select(*cols), key, t_seconds, block_seconds, within, "after", key_groups)
    return grouped.groupBy("_tw_group", "_tw_bucket").applyInPandasWithState(
        step, out_schema, "rows binary, done_wm bigint", "append", GroupStateTimeout.EventTimeTimeout
    )
