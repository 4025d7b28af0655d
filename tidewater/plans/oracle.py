"""Fragments shared by the DuckDB statements that state job results."""


def floor_div(expr: str, n: int) -> str:
    """DuckDB integer floor division of a bigint expression by a positive constant."""
    return f"(({expr}) // {n} - CASE WHEN ({expr}) % {n} < 0 THEN 1 ELSE 0 END)"


def ts_from_ms(expr: str) -> str:
    """Timestamp from epoch milliseconds, keeping them."""
    return f"make_timestamp(({expr}) * 1000)"


def ts_from_s(expr: str) -> str:
    """Timestamp from epoch seconds."""
    return f"make_timestamp(({expr}) * 1000000)"
