WITH missing AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS markers
)
SELECT books.* REPLACE (
    if(list_contains(markers, book_name), NULL, book_name) AS book_name,
    if(list_contains(markers, author), NULL, author) AS author,
    if(list_contains(markers, description), NULL, description) AS description,
    if(list_contains(markers, listening_time), NULL, listening_time) AS listening_time,
    if(list_contains(markers, ranks_and_genre), NULL, ranks_and_genre) AS ranks_and_genre
)
FROM books, missing
