-- The selected rows with their searches in the corpus.
SELECT *, run_date AS as_of FROM selected_signals LEFT JOIN normalize_names USING (company_name)
