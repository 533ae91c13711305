"""DuckDB SQL fragments shared by the SQL statements that check the jobs.

Each job in :mod:`tidewater.plans` that can be stated in plain SQL carries a
``*_SQL`` constant beside it; the tests run that SQL with DuckDB over the
same Parquet tables and compare. These fragments spell out the shared rules
(valid index dates and points, text folding, current versions) once.
"""

# Epoch milliseconds of an index date text ({x}), NULL when invalid.
DATE_MS = (
    "(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN epoch_ms(try_strptime({x}, '%Y-%m-%d %H:%M:%S')) "
    "WHEN regexp_full_match({x}, '-?[0-9]{{1,15}}') THEN CAST({x} AS BIGINT) END)"
)

# Parts of a point text ({x}).
POINT_RE = "'(-?[0-9]+(\\.[0-9]+)?) *, *(-?[0-9]+(\\.[0-9]+)?)'"
POINT_LAT_RAW = "(CASE WHEN regexp_full_match({x}, " + POINT_RE + ") THEN CAST(regexp_extract({x}, " + POINT_RE + ", 1) AS DOUBLE) END)"
POINT_LON_RAW = "(CASE WHEN regexp_full_match({x}, " + POINT_RE + ") THEN CAST(regexp_extract({x}, " + POINT_RE + ", 3) AS DOUBLE) END)"
POINT_OK = (
    "(" + POINT_LAT_RAW + " BETWEEN -90 AND 90 AND " + POINT_LON_RAW + " BETWEEN -180 AND 180)"
)

# Folding of free text.
STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
RULE = "nullif(regexp_replace(lower(" + STRIP + "), '\\s+', ' ', 'g'), '')"
SEVERITY = (
    "(CASE WHEN lower(" + STRIP + ") IN ('low', 'medium', 'high', 'critical') THEN lower(" + STRIP + ") END)"
)

# Current alerts: per alert_id the row with the greatest ingest_ts.
CURRENT_ALERTS = (
    "SELECT * FROM alerts_raw "
    "QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ingest_ts DESC, batch_id DESC) = 1"
)

# Well-formed verdicts and the latest one per alert.
WELL_FORMED_VERDICTS = (
    "SELECT * FROM alert_verdicts WHERE verdict IS NOT NULL AND is_threat IS NOT NULL "
    "AND enriched_at IS NOT NULL AND hit_count IS NOT NULL AND confidence IS NOT NULL"
)
LATEST_VERDICTS = (
    "SELECT * FROM (" + WELL_FORMED_VERDICTS + ") "
    "QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY enriched_at DESC, batch_id DESC) = 1"
)

# Each root's latest listing, one row per path.
LATEST_LISTING = (
    "SELECT DISTINCT l.* FROM file_listing l JOIN "
    "(SELECT root_id, max(listed_at) AS listed_at FROM file_listing GROUP BY root_id) m "
    "USING (root_id, listed_at)"
)


def sub(fragment: str, x: str) -> str:
    """Fill a fragment's ``{x}`` with a column expression."""
    return fragment.format(x=x)
