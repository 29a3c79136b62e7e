SELECT row_id, rating, prediction, if(rating >= 4, 1, 0) AS relevant,
       if(round(prediction, 9) >= 4, 1, 0) AS predicted_relevant
FROM split_train_test, (SELECT avg(rating) AS prediction FROM split_train_test WHERE side = 'train')
WHERE side = 'test'
