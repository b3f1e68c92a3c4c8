-- Distinct crash ids of the damages table, NULL once.
SELECT DISTINCT CRASH_ID FROM damages
