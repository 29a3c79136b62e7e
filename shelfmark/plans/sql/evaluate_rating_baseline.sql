SELECT (SELECT count(*) FROM split_train_test WHERE side = 'train') AS n_train,
       (SELECT count(*) FROM mean_baseline) AS n_test,
       count(*) AS n_scored,
       (SELECT avg(rating) FROM split_train_test WHERE side = 'train') AS train_mean,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse,
       coalesce(sum(relevant * predicted_relevant) / nullif(sum(predicted_relevant), 0), 0) AS "precision",
       coalesce(sum(relevant * predicted_relevant) / nullif(sum(relevant), 0), 0) AS recall
FROM mean_baseline
WHERE rating IS NOT NULL
