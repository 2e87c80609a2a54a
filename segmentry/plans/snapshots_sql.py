"""DuckDB SQL equivalents of the snapshot jobs."""

IS_LABELLED = "segment IN ('A', 'B', 'C', 'D', 'E')"
MEMBERS = "(SELECT DISTINCT * FROM member_monthly)"

BALANCE_UPSERT = """
SELECT * FROM balance_monthly
QUALIFY row_number() OVER (PARTITION BY id, base_month ORDER BY loaded_at DESC) = 1
"""

ATTACH_SEGMENT = f"""
SELECT s.id, s.base_month, s.amt_lump_r6m, m.segment, m.id IS NOT NULL AS matched
FROM spend_monthly s LEFT JOIN {MEMBERS} m ON s.id = m.id AND s.base_month = m.base_month
"""

CUSTOMER_PANEL = f"""
SELECT s.* EXCLUDE (file_name, loaded_at), m.* EXCLUDE (id, base_month), b.* EXCLUDE (id, base_month, loaded_at),
       m.id IS NOT NULL AS has_member, b.id IS NOT NULL AS has_balance
FROM spend_monthly s
LEFT JOIN {MEMBERS} m ON s.id = m.id AND s.base_month = m.base_month
LEFT JOIN ({BALANCE_UPSERT}) b ON s.id = b.id AND s.base_month = b.base_month
"""

SNAPSHOT_KEY_AUDIT = f"""
WITH keyed AS (
    SELECT table_name, base_month, id, count(*) AS n FROM (
        SELECT 'spend_monthly' AS table_name, base_month, id FROM spend_monthly
        UNION ALL SELECT 'member_monthly', base_month, id FROM member_monthly
        UNION ALL SELECT 'balance_monthly', base_month, id FROM balance_monthly)
    GROUP BY ALL)
SELECT table_name, k.base_month, sum(n)::BIGINT AS n_rows, count(*) AS n_ids,
       count(*) FILTER (n > 1) AS n_repeated_ids, count(*) FILTER (m.id IS NULL) AS n_ids_without_member,
       first(k.id ORDER BY n DESC, k.id) AS top_id, max(n) AS top_rows
FROM keyed k LEFT JOIN {MEMBERS} m ON k.id = m.id AND k.base_month = m.base_month
GROUP BY ALL
"""

_SIX_FIELDS_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 6)

CSV_EXTRACT_LOAD = f"""
WITH split AS (
    SELECT file_name, line, regexp_full_match(line, '{_SIX_FIELDS_PATTERN}') AS six_fields,
           [{", ".join(f"regexp_extract(line, '^{_SIX_FIELDS_PATTERN}$', {group})" for group in range(1, 7))}] AS raw
    FROM extract_lines WHERE line_no <> 1 AND line <> ''),
unquoted AS (
    SELECT *, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f FROM split),
checked AS (
    SELECT *, six_fields AND f[1] IS NOT NULL
              AND list_bool_and([x IS NULL OR regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL
                                 FOR x IN [f[1], f[4], f[5]]])
              AND (f[6] IS NULL OR regexp_full_match(f[6], '-?[0-9]+([.][0-9]+)?')
                   AND coalesce(isfinite(try_cast(f[6] AS DOUBLE)), false)) AS valid
    FROM unquoted)
SELECT file_name, valid, if(valid, f[1], NULL)::BIGINT AS id, if(valid, f[2], NULL) AS region,
       if(valid, f[3], NULL) AS employer, if(valid, f[4], NULL)::BIGINT AS amt_credit_b1m,
       if(valid, f[5], NULL)::BIGINT AS cnt_credit_b1m, if(valid, f[6], NULL)::DOUBLE AS util_b1m,
       if(valid, NULL, line) AS bad_line
FROM checked
"""
