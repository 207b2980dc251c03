WITH contents AS (
    SELECT feed, row_no,
        list_transform(
            list_value(*COLUMNS(* EXCLUDE (row_no))), lambda field: coalesce(field, '')
        ) AS content
    FROM raw_rows
)
SELECT feed, row_no,
    min(row_no) OVER copies AS first_row_no,
    row_number() OVER copies AS copy_no
FROM contents
WINDOW copies AS (PARTITION BY content ORDER BY row_no)
QUALIFY copy_no > 1
