-- Distinct lines of the clean master.
SELECT DISTINCT line FROM clean_master WHERE line IS NOT NULL
