SELECT run_id,
       count(*) AS calls,
       count(end_s) AS finished,
       min(end_s - start_s) AS min_s,
       max(end_s - start_s) AS max_s,
       avg(end_s - start_s) AS mean_s,
       max(end_s) - min(start_s) AS elapsed_s
FROM (SELECT DISTINCT * FROM model_calls)
GROUP BY run_id
