SELECT batch_no, email, count(*) AS row_count
FROM staged_rows
GROUP BY batch_no, email
HAVING row_count > 1
