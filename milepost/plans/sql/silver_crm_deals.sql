-- Current deals under business names.
SELECT * EXCLUDE (run) FROM converted_deal_snapshots WHERE run = (SELECT max(run) FROM crm_deals)
