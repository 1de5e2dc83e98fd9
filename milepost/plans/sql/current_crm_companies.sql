-- The CRM company snapshot of the greatest run.
SELECT * FROM crm_company_snapshots WHERE run = (SELECT max(run) FROM crm_companies)
