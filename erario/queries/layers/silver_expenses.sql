-- uses: expenses
SELECT * EXCLUDE (seq, fetched_at, date_text, place) FROM expenses
