"""Reference SQL (DuckDB dialect) for the advert jobs SQL can state: cleaning, company pairs and
resolution, and the seeded split. The pair query compares all name pairs (quadratic), which is
only meant for checking the pruned Spark join on small tables."""

_CLEAN = """
f AS (
  SELECT Id, coalesce(Title, 'Missing') AS Title, coalesce(FullDescription, 'Missing') AS FullDescription,
         coalesce(ContractType, 'Missing') AS ContractType, coalesce(ContractTime, 'Missing') AS ContractTime,
         coalesce(Company, 'Missing') AS Company, coalesce(Category, 'Missing') AS Category,
         coalesce(SourceName, 'Missing') AS SourceName, SalaryNormalized
  FROM job_adverts
),
c AS (
  SELECT *, trim(
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      lower(Company), '.', ''), '@', ''), 'the', ''), 'of', ''), 'limited', ''), 'ltd', ''), 'plc', ''),
      'llp', ''), 'group', ''), 'recruit', ''), 'recruitment', ''), 'recruiting', ''), 'consulting', ''),
      'solutions', ''), 'solution', ''), 'services', ''), 'service', ''), 'associates', ''),
      'healthcare', ''), 'education', ''), 'personnel', ''), 'resourcing', ''),
    ' \t\n\r') AS company_clean
  FROM f
)"""

ADVERT_CLEANING_SQL = "WITH " + _CLEAN + """
SELECT Id, Title, FullDescription, ContractType, ContractTime, Company, Category, SourceName,
       SalaryNormalized, company_clean
FROM c
"""

_NAMES = _CLEAN + """,
n AS (
  SELECT row_number() OVER (ORDER BY min(Id)) AS id, company_clean AS name
  FROM c GROUP BY company_clean
),
pr AS (
  SELECT a.id AS id_1, b.id AS id_2, a.name AS name_1, b.name AS name_2,
         jaro_winkler_similarity(a.name, b.name) AS score
  FROM n a JOIN n b ON a.id < b.id
  WHERE length(a.name) > 0 AND length(b.name) > 0
),
pairs AS (SELECT * FROM pr WHERE round(score, 12) >= 0.92)"""

COMPANY_MATCH_PAIRS_SQL = "WITH " + _NAMES + """
SELECT id_1 :: BIGINT AS id_1, id_2 :: BIGINT AS id_2, name_1, name_2, score FROM pairs
"""

COMPANY_RESOLUTION_SQL = "WITH " + _NAMES + """,
low AS (SELECT id_2 AS id, min(id_1) AS link FROM pairs GROUP BY id_2),
m AS (SELECT n.name, coalesce(low.link, n.id) AS company_id FROM n LEFT JOIN low ON low.id = n.id)
SELECT c.Id, c.company_clean, m.company_id :: BIGINT AS company_id
FROM c JOIN m ON m.name = c.company_clean
"""

ADVERT_SPLIT_SQL = """
WITH r AS (
  SELECT Id, row_number() OVER (ORDER BY md5('42:' || CAST(Id AS VARCHAR)), Id) AS rk, count(*) OVER () AS n
  FROM job_adverts
)
SELECT Id, CASE WHEN rk <= floor(0.6 * n + 1e-9) THEN 'train' ELSE 'test' END AS set FROM r
"""

SALARY_BENCHMARK_SQL = """
SELECT Category AS category, LocationNormalized AS location, kind AS contract_time, count(*) AS n,
       quantile_cont(SalaryNormalized, 0.25) AS salary_low, quantile_cont(SalaryNormalized, 0.5) AS salary_median,
       quantile_cont(SalaryNormalized, 0.75) AS salary_high
FROM (SELECT *, coalesce(ContractTime, 'Missing') AS kind FROM job_adverts)
GROUP BY CUBE (Category, LocationNormalized, kind)
"""
