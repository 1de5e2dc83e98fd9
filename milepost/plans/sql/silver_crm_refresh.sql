-- What becomes of the raw CRM rows.
SELECT * EXCLUDE (archived_rows) FROM raw_row_accounts WHERE starts_with(table_name, 'crm_')
