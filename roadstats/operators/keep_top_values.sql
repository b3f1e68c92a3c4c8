-- Unit rows whose colour is among the 10 commonest real colours.
WITH kept AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
)
SELECT * FROM units WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM kept)
