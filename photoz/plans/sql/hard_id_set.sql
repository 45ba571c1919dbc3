-- Distinct stored hard ids and how often each is listed.
SELECT objid, count(*) AS n_listed FROM hard_ids WHERE objid IS NOT NULL GROUP BY objid
