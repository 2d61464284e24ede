"""Reference SQL (DuckDB dialect) for the sequence and set jobs."""

RUN_LENGTHS_SQL = """
WITH o AS (SELECT hacker_id, submission_id, challenge_id,
                  lag(challenge_id) OVER (PARTITION BY hacker_id ORDER BY submission_id) AS prev,
                  row_number() OVER (PARTITION BY hacker_id ORDER BY submission_id) AS pos
           FROM submissions),
r AS (SELECT *, sum(CASE WHEN pos = 1 OR prev IS DISTINCT FROM challenge_id THEN 1 ELSE 0 END)
                  OVER (PARTITION BY hacker_id ORDER BY submission_id) AS run_no
      FROM o)
SELECT hacker_id, CAST(run_no AS INTEGER) AS run_no, any_value(challenge_id) AS challenge_id,
       count(*) AS run_length
FROM r GROUP BY hacker_id, run_no
"""

DEDUP_WITHIN_BLOCKS_SQL = """
WITH n AS (SELECT hacker_id, submission_id, challenge_id,
                  (row_number() OVER (PARTITION BY hacker_id ORDER BY submission_id) - 1) // 3 + 1 AS block
           FROM submissions)
SELECT hacker_id, CAST(block AS BIGINT) AS block, min(submission_id) AS submission_id, challenge_id
FROM n GROUP BY hacker_id, block, challenge_id
"""

APPLY_REMOVALS_SQL = """
WITH s AS (SELECT DISTINCT hacker_id, score FROM submissions)
SELECT hacker_id,
       CAST(coalesce(sum(score) FILTER (WHERE score NOT IN (SELECT score FROM difficulty WHERE score IS NOT NULL)),
                     0) AS BIGINT) AS remaining_sum
FROM s GROUP BY hacker_id
"""

MEAN_SCORE_PER_KEY_SQL = """
SELECT hacker_id,
       CASE WHEN count(score) > 0
            THEN sign(sum(score)) * ((200 * abs(sum(score)) + count(score)) // (2 * count(score))) / 100.0
       END AS mean_score
FROM submissions GROUP BY hacker_id
"""

DISTINCT_AVERAGE_SQL = """
SELECT category, avg(DISTINCT price) AS avg_distinct_price FROM shop_products GROUP BY category
"""
