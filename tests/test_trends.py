"""The listing panel, turnover of listings and the comparison of files on hand-written rows."""

import datetime
from hostlens.plans.trends import listing_panel, listing_turnover


def _day(text):
    return datetime.date.fromisoformat(text)


SNAPSHOTS = "id long, snapshot_date date, source_file string, host_id long, host_is_superhost int, price int"


def test_later_reviews_change_no_panel_row(spark):
    snapshots = spark.createDataFrame(
        [(1, _day("2019-03-01"), "a", 7, 0, 10), (1, _day("2019-03-01"), "b", 7, 1, 12), (1, _day("2019-05-01"), "c", 7, 1, 13),
         (2, _day("2019-03-01"), "a", 8, 0, 10), (3, None, "a", 8, 0, 10)], SNAPSHOTS)
    # The day 365 days before a snapshot lies just outside its last 365 days.
    early = [(1, _day("2018-03-01"), 1.0), (1, _day("2018-03-02"), 0.5), (1, _day("2019-03-01"), 0.0), (4, _day("2019-01-01"), 1.0)]
    late = [(1, _day("2019-03-02"), -1.0), (2, _day("2019-03-02"), -1.0)]
    panels = [{(r.id, r.snapshot_date): tuple(r)[2:] for r in listing_panel(
        snapshots, spark.createDataFrame(rows, "listing_id long, date date, sentiment_score double")).collect()}
        for rows in (early, early + late)]
    first = (1, _day("2019-03-01"))
    assert [(p[first][1], p[first][3:]) for p in panels] == [(1, (3, 0.5, 2, 0.25))] * 2
    assert panels[0][2, _day("2019-03-01")][3:] == panels[1][2, _day("2019-03-01")][3:] == (0, None, 0, None)
    assert len(panels[1]) == 3 and panels[1][1, _day("2019-05-01")][3:] == (4, 0.125, 2, -0.5)


def test_turnover_adds_up(spark):
    cities = spark.createDataFrame([("r", "R"), ("s", "S")], "region string, city string")
    present = {"r/2018-01-01": [1, 2, 2], "r/2018-02-01": [1, 3], "r/2019-03-01": [2, 3, 4], "s/2018-02-01": [1]}
    files = [(k, f"{name}/x.csv") for name, ids in present.items() for k in ids]
    exports = [spark.createDataFrame([f for f in files if year in f[1]], "id long, source_file string") for year in ("/2018", "/2019")]
    rows = {(r.city, str(r.export_date)): tuple(r)[2:] for r in listing_turnover(cities, *exports).collect()}
    assert rows == {("R", "2018-01-01"): (2, 2, 0, 0), ("R", "2018-02-01"): (2, 1, 0, 1), ("R", "2019-03-01"): (3, 1, 1, 1),
                    ("S", "2018-02-01"): (1, 1, 0, 0)}
