"""Common table expressions (CTEs) shared by the SQL queries."""

EDGES = "edges AS (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"

DEGREES = f"""{EDGES},
degrees AS (
    SELECT user_id, sum(incoming)::BIGINT AS followers, sum(1 - incoming)::BIGINT AS followees
    FROM (SELECT dst AS user_id, 1 AS incoming FROM edges UNION ALL SELECT src, 0 FROM edges)
    GROUP BY user_id)"""

SIMPLE_EDGES = (
    "follows AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst)"
)

SIMPLE_DEGREES = f"""{SIMPLE_EDGES},
degrees AS (
    SELECT user_id, sum(incoming)::BIGINT AS followers, sum(1 - incoming)::BIGINT AS followees
    FROM (SELECT dst AS user_id, 1 AS incoming FROM follows UNION ALL SELECT src, 0 FROM follows)
    GROUP BY user_id)"""

LINKS = """links AS (
    SELECT DISTINCT least(src, dst) AS user_a, greatest(src, dst) AS user_b FROM follow_edges WHERE src <> dst),
neighbours AS (
    SELECT user_id, count(*) AS neighbours FROM (SELECT unnest([user_a, user_b]) AS user_id FROM links)
    GROUP BY user_id),
corners AS (
    SELECT x.user_a AS a, y.user_a AS b, x.user_b AS c
    FROM links x
    JOIN links y ON y.user_b = x.user_b AND x.user_a < y.user_a
    SEMI JOIN links z ON z.user_a = x.user_a AND z.user_b = y.user_a)"""

# Requires a preceding CTE named edges.
WALKS = """walks AS (
    SELECT x.src AS a, y.src AS b, z.src AS c
    FROM edges x JOIN edges y ON y.src = x.dst JOIN edges z ON z.src = y.dst AND z.dst = x.src)"""

CYCLES = """cycles AS (
    SELECT x.src AS a, y.src AS b, z.src AS c
    FROM follows x JOIN follows y ON y.src = x.dst JOIN follows z ON z.src = y.dst AND z.dst = x.src)"""

PARSED_LINES = """parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN src_text = '' OR dst_text = '' THEN 'missing_field'
        WHEN NOT regexp_full_match(src_text || ',' || dst_text, '[+-]?[0-9]+,[+-]?[0-9]+') THEN 'not_integer'
        WHEN src IS NULL OR dst IS NULL THEN 'overflow' END AS reason
    FROM (
        SELECT *, split_part(line, ',', 1) AS src_text, split_part(line, ',', 2) AS dst_text,
            try_cast(src_text AS BIGINT) AS src, try_cast(dst_text AS BIGINT) AS dst
        FROM edge_lines)),
valid AS (SELECT * FROM parsed WHERE reason IS NULL)"""

TOKENS = """tokens AS (
    SELECT line_id, file_name, generate_subscripts(parts, 1)::INTEGER AS token_no, unnest(parts) AS token
    FROM (
        SELECT *, string_split(rtrim(line, ' '), ' ') AS parts
        FROM follower_lines WHERE NOT regexp_full_match(line, ' +'))),
valid AS (
    SELECT *, split_part(token, ',', 1) AS src, split_part(token, ',', 2) AS dst
    FROM tokens WHERE regexp_matches(token, ',[^,]'))"""

# Convert to naive UTC timestamps so that queries do not depend on the connection's time zone.
CHANGES = """changes AS (
    SELECT DISTINCT event_id, src, dst, kind = 'follow' AS is_follow,
        make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(received_at)) AS received_at
    FROM follow_events
    WHERE kind IN ('follow', 'unfollow') AND src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL)"""

NEW_FOLLOWS = (
    f"{CHANGES}, made AS (SELECT * FROM changes WHERE is_follow AND src <> dst)"
)
