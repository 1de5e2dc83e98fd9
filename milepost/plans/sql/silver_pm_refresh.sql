-- What becomes of the raw PM rows.
SELECT * FROM raw_row_accounts WHERE starts_with(table_name, 'pm_')
