"""Common table expressions shared by the DuckDB versions of the queries."""

IS_CLEAN = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"

HISTORY = f"history AS (SELECT * FROM ratings WHERE {IS_CLEAN})"

HOLDOUT = f"""
holdout AS (SELECT * FROM holdout_ratings WHERE {IS_CLEAN}),
relevant AS (SELECT user_id, item_id, max(rating) AS rating FROM holdout GROUP BY ALL),
wanted AS (
    SELECT user_id, count(*) AS n_relevant,
           list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(count(*), 10))]) AS ideal
    FROM relevant GROUP BY user_id),
held_out AS (
    SELECT user_id, item_id FROM holdout
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) = 1)"""

MESSAGES = f"messages AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_CLEAN})"

LEAVE_ONE_OUT = f"""{HISTORY},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY rating DESC, item_id, ts NULLS LAST) AS position
    FROM history),
train AS (SELECT * FROM numbered WHERE position > 1),
test AS (SELECT * FROM numbered WHERE position = 1)"""

PREDICTION = "list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])"

# Must follow HOLDOUT in the WITH clause. Cold-start rows are kept with a null prediction.
SCORED = f"""
scored AS (
    SELECT holdout.*, {PREDICTION} AS prediction
    FROM holdout LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN item_factors i USING (item_id))"""

GRID = f"""
grid AS (SELECT user_id, item_id, {PREDICTION} AS prediction FROM user_factors u, item_factors i),
full_ranking AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS position
    FROM grid),
top AS (
    SELECT user_id, position::INT AS position, item_id, prediction
    FROM full_ranking WHERE position <= 10)"""

SCORES = """
scorers AS (SELECT DISTINCT scorer FROM candidate_scores),
scores AS (
    SELECT scorer, user_id, item_id, max(prediction) AS prediction FROM candidate_scores
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(prediction) GROUP BY ALL),
top AS (
    SELECT *, (row_number() OVER (
        PARTITION BY scorer, user_id ORDER BY prediction DESC, item_id))::INT AS position
    FROM scores QUALIFY position <= 10)"""

PARSED = r"""
fields AS (SELECT *, string_split(line, '::') AS f FROM rating_lines),
parsed AS (
    SELECT file_name, line,
           if(f[1] SIMILAR TO '[+-]?[0-9]+', try_cast(f[1] AS BIGINT), NULL) AS user_id,
           if(f[2] SIMILAR TO '[+-]?[0-9]+', try_cast(f[2] AS BIGINT), NULL) AS item_id,
           if(f[3] SIMILAR TO '[+-]?[0-9]+', try_cast(f[3] AS INT), NULL) AS whole_rating,
           if(f[3] SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
                  AND try_cast(split_part(f[3], '.', 1) AS BIGINT) IS NOT NULL,
              try_cast(f[3] AS DOUBLE), NULL) AS rating,
           if(f[4] SIMILAR TO '[+-]?[0-9]+', try_cast(f[4] AS BIGINT), NULL) AS ts
    FROM fields)"""
