SELECT row_id,
       if(row_number() OVER (ORDER BY md5('42:' || row_id), row_id) <= ceil(count(*) OVER () / 5), 'test', 'train')
           AS side,
       rating
FROM books
