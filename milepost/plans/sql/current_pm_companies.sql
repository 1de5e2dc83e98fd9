-- The PM company snapshot of the greatest run.
SELECT * FROM pm_company_snapshots WHERE run = (SELECT max(run) FROM pm_companies)
