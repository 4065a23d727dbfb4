"""The summary from which the reports of a stretch of the log follow."""

from __future__ import annotations

from golden import log_frame
from rechargewatch.operators import history, parse


def note(minute: int, code: int) -> str:
    """A notification made up for the test."""
    at = f"202605011{minute // 60}{minute % 60:02d}00000"
    return (
        f'{{"serviceName":"reChargeNotifyReq","requestId":"{at}000001","bussinessRst":"0000",'
        f'"provinceCode":"{code}","chargefee":"50.00","receiveNotifyTime":"{at}"}}'
    )


def test_digest_has_no_row_for_each_pair_of_minute_and_province(spark):
    values = [note(minute, code) for minute in range(40, 80) for code in range(100, 120)]
    bad = ["{bad", None]  # made up for the test
    rows = log_frame(spark, values + bad)
    digest = history.digest(parse.classify_log(rows.union(rows)))
    # 40 minutes, 20 provinces in each of two hours, and two rejects.
    assert digest.count() == 40 + 2 * 20 + 2

    summed = history.summary(digest)
    minutes = [tuple(r) for r in history.minute_trend(summed).collect()]
    assert len(minutes) == 40 and {m[1:] for m in minutes} == {(40, 40)}
    hours = {r["hour"]: (r["success_count"], float(r["amount"])) for r in history.hourly_revenue(summed).collect()}
    assert hours == {"2026050110": (800, 40_000.0), "2026050111": (800, 40_000.0)}

    # A message that came twice is rejected twice.
    rejects = [(r["reason"], r["value"]) for r in history.rejects(digest).collect()]
    assert sorted(rejects, key=str) == sorted([("malformed_json", v) for v in bad * 2], key=str)
