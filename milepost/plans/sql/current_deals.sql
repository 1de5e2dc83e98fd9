-- The deal snapshot of the greatest run.
SELECT * FROM deal_snapshots WHERE run = (SELECT max(run) FROM crm_deals)
