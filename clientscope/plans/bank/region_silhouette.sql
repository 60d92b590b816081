-- uses: account_features_complete
-- Exact mean silhouette of complete accounts clustered by region over
-- (unemployment, urban_ratio), squared Euclidean distance, all point pairs.
WITH points AS (
    SELECT row_number() OVER () AS id, region, unemployment AS x, urban_ratio AS y
    FROM account_features_complete
), sizes AS (
    SELECT region, count(*) AS n FROM points GROUP BY region
), means AS (
    SELECT p.id, p.region AS own, q.region AS other,
           sum((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) AS total
    FROM points p JOIN points q ON p.id <> q.id
    GROUP BY ALL
), per_point AS (
    SELECT p.id, s.n,
           (SELECT m.total FROM means m WHERE m.id = p.id AND m.other = p.region) / (s.n - 1) AS a,
           (SELECT min(m.total / t.n) FROM means m JOIN sizes t ON t.region = m.other
             WHERE m.id = p.id AND m.other <> p.region) AS b
    FROM points p JOIN sizes s ON s.region = p.region
), scores AS (
    SELECT CASE WHEN n = 1 THEN 0.0 WHEN a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS score
    FROM per_point
)
SELECT (SELECT count(*) FROM points) AS n_points,
       (SELECT count(*) FROM sizes) AS n_clusters,
       CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE (SELECT avg(score) FROM scores) END AS silhouette
