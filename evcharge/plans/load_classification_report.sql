-- Precision, recall, F1 and support per load class with accuracy, macro/weighted F1 and balanced accuracy.
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
k AS (SELECT * FROM d WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
      AND kwh_delivered IS NOT NULL AND NOT isnan(kwh_delivered) AND kwh_delivered > 0),
q AS (SELECT quantile_cont(kwh_delivered, 0.99) AS q FROM k),
a AS (SELECT date_trunc('hour', connection_time) AS hour_ts, sum(kwh_delivered) AS total_kwh
      FROM k, q WHERE kwh_delivered < q.q GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM a),
s AS (SELECT g.hour_ts, coalesce(a.total_kwh, 0.0) AS y, row_number() OVER (ORDER BY g.hour_ts) - 1 AS pos,
             count(*) OVER () AS n FROM g LEFT JOIN a USING (hour_ts)),
p AS (SELECT s.*, lag(y, 24) OVER (ORDER BY pos) AS yhat FROM s),
t AS (SELECT * FROM p WHERE pos >= floor(0.8 * n) AND pos >= 24),
th AS (SELECT CASE WHEN count(*) > 10 THEN quantile_cont(y, 0.66) ELSE 10.0 END AS thr FROM t WHERE y > 0),
c AS (SELECT CASE WHEN y <= 0 THEN 'Low' WHEN y < thr THEN 'Moderate' ELSE 'Busy' END AS ac,
             CASE WHEN yhat <= 0 THEN 'Low' WHEN yhat < thr THEN 'Moderate' ELSE 'Busy' END AS pc FROM t, th),
grid AS (SELECT a.c AS actual_class, b.c AS predicted_class
         FROM (VALUES ('Low'), ('Moderate'), ('Busy')) a(c), (VALUES ('Low'), ('Moderate'), ('Busy')) b(c)),
cnt AS (SELECT ac, pc, count(*) AS n FROM c GROUP BY ALL), cells AS (
  SELECT g.actual_class, g.predicted_class, coalesce(cnt.n, 0) AS n
  FROM grid g LEFT JOIN cnt ON cnt.ac = g.actual_class AND cnt.pc = g.predicted_class
), per AS (
  SELECT cls AS class,
         (SELECT sum(n) FROM cells WHERE actual_class = cls) AS support,
         (SELECT sum(n) FROM cells WHERE predicted_class = cls) AS predicted,
         (SELECT sum(n) FROM cells WHERE actual_class = cls AND predicted_class = cls) AS correct
  FROM (VALUES ('Low'), ('Moderate'), ('Busy')) v(cls)
), pr AS (
  SELECT class, support, correct,
         CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall
  FROM per
), f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pr
)
SELECT class, precision, recall, f1, CAST(support AS BIGINT) AS support,
       CASE WHEN sum(support) OVER () > 0 THEN sum(correct) OVER () / sum(support) OVER () ELSE 0.0 END AS accuracy,
       avg(f1) OVER () AS macro_f1,
       CASE WHEN sum(support) OVER () > 0 THEN sum(f1 * support) OVER () / sum(support) OVER () ELSE 0.0 END AS weighted_f1,
       avg(CASE WHEN support > 0 THEN recall END) OVER () AS balanced_accuracy
FROM f
