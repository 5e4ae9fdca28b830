"""Reports on participation, against counting day by day."""

import random
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from termlake.plans import jobs, rosters

FIRST, LAST = date(2024, 3, 8), date(2024, 3, 14)  # clocks change on the 10th


def test_headcount_equals_counting_every_midnight(spark):
    rng, rows = random.Random(4), []
    start = datetime(2024, 3, 6, tzinfo=timezone.utc)
    for _ in range(120):
        at = start + timedelta(hours=rng.randrange(24 * 9), minutes=rng.choice([0, 0, 30]))
        to = None if rng.random() < 0.2 else at + timedelta(hours=rng.randrange(1, 80))
        kind = rng.choice(["StudentEnrollment"] * 5 + ["TeacherEnrollment", None])
        rows.append((rng.randrange(6), rng.choice([1, 2, 3, None]), kind, rng.choice(["active"] * 4 + ["deleted"]), rng.choice(["U", None, "D"]), at.isoformat(), to and to.isoformat()))
    schema = "value_user_id long, value_course_id long, value_type string, value_workflow_state string, meta_action string, valid_from string, valid_to string"
    versions = spark.createDataFrame(rows, schema).withColumns({c: F.col(c).cast("timestamp") for c in ("valid_from", "valid_to")})
    expected, before = [], {}
    for n in range((LAST - FIRST).days + 1):
        day = FIRST + timedelta(n)
        midnight = datetime(day.year, day.month, day.day, tzinfo=ZoneInfo("US/Eastern"))
        now = {c: set() for c in (1, 2, 3)}
        for user, course, kind, state, action, at, to in rows:
            if course and (kind, state) == ("StudentEnrollment", "active") and action != "D":
                if datetime.fromisoformat(at) <= midnight and (to is None or midnight < datetime.fromisoformat(to)):
                    now[course].add(user)
        for course, students in now.items():
            old = before.get(course, students if n == 0 else set())
            if students or old:
                expected.append((day, course, len(students), len(students - old), len(old - students)))
        before = now
    counts = rosters.headcount(versions, FIRST, LAST)
    assert sorted(map(tuple, counts.collect())) == sorted(expected)
    # The versions, which may take long to work out, are read once.
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_students_without_a_working_login(spark, data_dir):
    root = f"{data_dir}/odd"
    students = jobs.live_enrollments(spark, root).where("value_type = 'StudentEnrollment' and value_workflow_state = 'active'")
    live = {r["key_id"] for r in jobs.live_users(spark, root).select("key_id").collect()}
    ids = sorted({r["value_user_id"] for r in students.select("value_user_id").collect() if r["value_user_id"] in live})
    # Logins made up for the test: one that works, one deleted, one without a name.
    rows = [(ids[0], "active", "a", None), (ids[0], "deleted", "b", None), (ids[1], "active", "c", "D"), (ids[2], "active", None, "U")]
    logins = spark.createDataFrame(rows, "value_user_id long, value_workflow_state string, value_unique_id string, meta_action string")
    found = {r["user_id"]: r["unusable_logins"] for r in rosters.students_without_login(spark, root, logins).collect()}
    assert found == {i: int(i in ids[1:3]) for i in ids[1:]}
