"""Reference SQL (DuckDB dialect) for the relational reports.

Statements read the tables ``city``, ``country``, ``station``, ``hackers``,
``challenges``, ``difficulty`` and ``submissions``.
"""

SELECT_ALL_SQL = "SELECT * FROM city"
SELECT_COLUMNS_SQL = "SELECT city, state FROM station"
FILTER_BY_ID_SQL = "SELECT * FROM city WHERE id = 1661"
FILTER_BY_COUNTRY_SQL = "SELECT * FROM city WHERE countrycode = 'JPN'"
DISTINCT_EVEN_IDS_SQL = "SELECT DISTINCT city FROM station WHERE id % 2 = 0"
VOWEL_BOUNDED_NAMES_SQL = """
SELECT DISTINCT city FROM station
WHERE regexp_matches(city, '^[aeiouAEIOU](.*[aeiouAEIOU])?$', 's')
"""
FLOORED_AVERAGE_SQL = "SELECT CAST(floor(avg(population)) AS BIGINT) AS avg_population FROM city"
DUPLICATE_COUNT_SQL = "SELECT count(city) - count(DISTINCT city) AS duplicate_count FROM station"
VALUE_RANGE_SQL = "SELECT max(population) - min(population) AS population_range FROM city"
BOUNDING_DIAGONAL_SQL = """
SELECT round(sqrt(pow(max(lat_n) - min(lat_n), 2) + pow(max(long_w) - min(long_w), 2)), 4) AS diagonal
FROM station
"""
UPPER_MEDIAN_SQL = """
WITH v AS (SELECT lat_n, row_number() OVER (ORDER BY lat_n) - 1 AS pos, count(*) OVER () AS n
           FROM station WHERE lat_n IS NOT NULL)
SELECT (SELECT round(lat_n, 4) FROM v WHERE pos = n // 2) AS median_lat_n
"""
SORTED_NAMES_SQL = "SELECT name FROM hackers ORDER BY name COLLATE \"binary\" NULLS FIRST"
SHORTEST_AND_LONGEST_SQL = """
WITH c AS (SELECT city, CAST(length(city) AS INTEGER) AS length FROM station WHERE city IS NOT NULL)
SELECT * FROM (SELECT * FROM c ORDER BY length, city LIMIT 1)
UNION
SELECT * FROM (SELECT * FROM c ORDER BY length DESC, city LIMIT 1)
"""
CITIES_IN_CONTINENT_SQL = """
SELECT c.name FROM city c JOIN country k ON c.countrycode = k.code WHERE k.continent = 'Africa'
"""
AVG_POPULATION_BY_CONTINENT_SQL = """
SELECT k.continent, CAST(floor(avg(c.population)) AS BIGINT) AS avg_population
FROM city c JOIN country k ON c.countrycode = k.code GROUP BY k.continent
"""
FULL_SCORE_COMPETITORS_SQL = """
SELECT h.hacker_id, h.name
FROM submissions s
JOIN hackers h ON s.hacker_id = h.hacker_id
JOIN challenges c ON s.challenge_id = c.challenge_id
JOIN difficulty d ON c.difficulty_level = d.difficulty_level
WHERE s.score = d.score
GROUP BY h.hacker_id, h.name
HAVING count(*) > 1
ORDER BY count(*) DESC, h.hacker_id
"""
CONTEST_LEADERBOARD_SQL = """
WITH best AS (SELECT hacker_id, challenge_id, max(score) AS best FROM submissions
              WHERE score IS NOT NULL GROUP BY hacker_id, challenge_id),
totals AS (SELECT hacker_id, CAST(sum(best) AS BIGINT) AS total FROM best GROUP BY hacker_id)
SELECT h.hacker_id, h.name, t.total FROM totals t JOIN hackers h ON t.hacker_id = h.hacker_id
WHERE t.total > 0 ORDER BY t.total DESC, h.hacker_id
"""
