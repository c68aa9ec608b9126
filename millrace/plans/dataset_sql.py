"""DuckDB SQL fragments shared by the expected-result queries."""

CUTOVER = "TIMESTAMPTZ '2025-03-04 00:00:00+00'"

CONTENT = "struct_pack(value, ts, status, amount, tags, address, memo)"

LATEST_CHANGES = """
    SELECT * FROM entity_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC, change_id DESC) = 1"""


def period_start_sql(time_expr: str, period_seconds: int, shift: int = 0) -> str:
    """Return SQL that floors ``time_expr`` to its UTC period start and adds ``shift`` seconds."""
    return f"to_timestamp(floor(epoch_us({time_expr}) / {period_seconds}e6) * {period_seconds} + {shift})"
