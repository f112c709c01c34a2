WITH envelopes AS (SELECT DISTINCT * FROM change_events)
SELECT * FROM envelopes
WHERE source.db IN ('shop', 'crm') AND source.db || '.' || source."table" IN ('shop.member', 'crm.contact')
