"""Both exports side by side, on small made-up lines."""

from termtally.plans import reconciliation
from termtally.sources import exports
from tests.fixtures import lines_df


def test_both_feeds_side_by_side(spark):
    classes = lines_df(spark, [
        "1,Fall 2030,Oak 1,M,0900,1000,Logic,10,20",
        "1,Fall 2030,Oak 1,M,0900,1000,Logic,10,20",        # sent again
        "2,Fall  2030, Oak 2,arr,0900,1000,Law,5,20",       # leading space; no meeting days needed
        "3,Fall 2030,Arr,M,0900,1000,Art,5,20",
        "4,Fall 2030,Oak 1,M,0900,1000,Art,many,20",
        "5,Fall 2030,Oak 1,M,0900,1000,Art,5",
        "6,Fall 2030, ,M,0900,1000,Art,5,20",
        "7,Fall 2030,Elm 1,M,0900,1000,Art,2147483647,20",
        "8,Fall 2030,Elm 1,M,0900,1000,Art,2147483647,20",
    ])
    departments = lines_df(spark, [
        "1,L 1,01,Fall 2030,L,Oak 1,M,0900,1000,Staff,11",
        "2,L 1,02,Fall 2030,L,CARR 1,M,0900,1000,Staff,7\r",  # "arr" inside a name is a real place
        "row_no,course_code,section,semester,department,location,days,start_time,end_time,instructor,enrolled",
    ])
    found = reconciliation.reconcile(
        reconciliation.building_records(classes, 9, exports.CLASS_FIELDS),
        reconciliation.building_records(departments, 11, exports.DEPARTMENT_FIELDS | {"enrolled": 10}))
    assert sorted(map(tuple, found.collect())) == [
        ("Fall2030", "CARR", 0, 1, 0, 7), ("Fall2030", "Elm", 2, 0, 4294967294, 0), ("Fall2030", "Oak", 2, 1, 15, 11)]
