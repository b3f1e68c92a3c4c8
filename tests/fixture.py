"""A small hand-made crash extract with known answers.

All rows are invented for the tests. Crash 1 has three male deaths on separate
rows and repeated join partners; crash 2 mixes a man and a woman and a 'NONE'
damages entry next to real damage; crash 3 has a 'NA' death count; crash 4
uses upper- and lower-case variants; crash 5 has NULL attributes; crash 6 a
death count of 3 and the two-space body style; crash 7 a unit without persons.
"""

from __future__ import annotations

import os

PERSONS_CSV = """CRASH_ID,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,PRSN_INJRY_SEV_ID,PRSN_AIRBAG_ID,PRSN_ALC_RSLT_ID,DEATH_CNT,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,DRIVER,MALE,WHITE,KILLED,NOT DEPLOYED,Positive,1,DRIVER LICENSE,Texas,78521
1,DRIVER,MALE,WHITE,KILLED,NOT DEPLOYED,Positive,1,COMMERCIAL DRIVER LIC.,Texas,78521
1,PASSENGER,MALE,HISPANIC,KILLED,NOT DEPLOYED,Negative,1,UNLICENSED,Texas,76010
2,DRIVER,FEMALE,HISPANIC,NOT INJURED,NOT DEPLOYED,Positive,0,DRIVER LICENSE,Texas,NULL
2,DRIVER,MALE,WHITE,INJURED,DEPLOYED,Positive,0,DRIVER LICENSE,Texas,00501
3,DRIVER,MALE,OTHER,UNKNOWN,DEPLOYED,Positive,NA,UNLICENSED,Ohio,
4,DRIVER,UNKNOWN,NA,INJURED,DEPLOYED,POSITIVE,0,DRIVER LICENSE,Ohio,79936
5,DRIVER,,,,,,,DRIVER LICENSE,,
6,DRIVER,MALE,HISPANIC,KILLED,NOT DEPLOYED,Negative,3,UNLICENSED,NA,79938
"""

UNITS_CSV = """CRASH_ID,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_HNR_FL,FIN_RESP_TYPE_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID
1,"PASSENGER CAR, 4-DOOR",FORD,RED,Y,PROOF OF LIABILITY INSURANCE,DAMAGED 5,NA
1,PICKUP,CHEVROLET,BLU,N,LIABILITY INSURANCE POLICY,DAMAGED 6,DAMAGED 2
2,MOTORCYCLE,HONDA,RED,Y,LIABILITY INSURANCE POLICY,,DAMAGED 5
2,PICKUP,FORD,NA,N,NA,DAMAGED 6,NA
3,POLICE MOTORCYCLE,TOYOTA,BLU,Y,LIABILITY INSURANCE POLICY,DAMAGED 4,
4,VAN,DODGE,WHI,N,PROOF OF LIABILITY INSURANCE,DAMAGED 6,NO DAMAGE
5,VAN,KIA,RED,N,PROOF OF LIABILITY INSURANCE,DAMAGED 5,NA
6,OTHER  (EXPLAIN IN NARRATIVE),NISSAN,,N,NA,INVALID VALUE,NA
6,NOT REPORTED,NA,WHI,N,NA,DAMAGED 1 MINIMUM,NA
7,MOTORCYCLE,HONDA,RED,Y,NA,DAMAGED 3,NA
"""

CHARGES_CSV = """CRASH_ID,CHARGE
1,FAIL TO CONTROL SPEED
1,SPEEDING
2,UNSAFE SPEED
3,NO LICENSE
4,speeding
5,SPEEDING
"""

DAMAGES_CSV = """CRASH_ID,DAMAGED_PROPERTY
1,NONE
1,FENCE
2,NONE
2,POLE
3,NONE
5,MAILBOX
"""

CSV_TEXT = {
    "primary_person": PERSONS_CSV,
    "units": UNITS_CSV,
    "charges": CHARGES_CSV,
    "damages": DAMAGES_CSV,
}

# Expected answers: a count is cnt; a ranking row is (rnk, value, cnt); a
# per-style row is (body style, ethnicity, cnt).
EXPECTED = {
    "male_fatality_rows": [(1,)],
    "two_wheeler_units": [(3,)],
    "fatal_no_airbag_makes": [(1, "CHEVROLET", 2), (2, "FORD", 2), (3, "NISSAN", 1)],
    "licensed_hit_and_run_pairs": [(4,)],
    "top_state_non_female_persons": [(1, "Texas", 4)],
    "injury_makes_third_and_fifth": [(3, "HONDA", 2), (5, "NISSAN", 1)],
    "top_ethnicity_per_body_style": [
        ("MOTORCYCLE", "HISPANIC", 1),
        ("PASSENGER CAR, 4-DOOR", "WHITE", 2),
        ("PICKUP", "WHITE", 3),
        ("VAN", "NA", 1),
    ],
    "alcohol_zips_by_persons": [(1, "78521", 2), (2, "00501", 1)],
    "severe_insured_property_none": [(2,)],
    "speeding_makes_weighted": [(1, "CHEVROLET", 12), (2, "FORD", 12), (3, "HONDA", 4)],
    "male_fatality_crashes": [(2,)],
    "fatal_no_airbag_makes_by_units": [(1, "CHEVROLET", 1), (2, "FORD", 1), (3, "NISSAN", 1)],
    "licensed_hit_and_run_units": [(2,)],
    "top_state_female_free_crashes": [(1, "Ohio", 2)],
    "injury_makes_third_to_fifth": [(3, "DODGE", 1), (4, "HONDA", 1), (5, "NISSAN", 1)],
    "alcohol_zips_by_crashes": [(1, "00501", 1), (2, "78521", 1)],
    "severe_insured_no_property_damage": [(1,)],
    "speeding_makes_by_units": [(1, "CHEVROLET", 1), (2, "FORD", 1), (3, "HONDA", 1)],
}


def write_fixture(folder: str, text: dict[str, str] | None = None) -> dict[str, str]:
    """Write the four CSV extracts into ``folder``; returns table -> file path."""
    os.makedirs(folder, exist_ok=True)
    paths = {}
    for name, body in (text or CSV_TEXT).items():
        paths[name] = os.path.join(folder, f"{name}.csv")
        with open(paths[name], "w", encoding="utf-8") as handle:
            handle.write(body)
    return paths
