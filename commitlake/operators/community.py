"""How repositories attract people: answers to issues, stars, and shared contributors.

Repeated deliveries and the order of arrival change nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.documents import as_long, as_wallclock
from commitlake.functions.expressions import as_of_literal, week_start
from commitlake.operators.history import REPOSITORY_NAME, is_plausible
from commitlake.operators.silver import ISSUES, documents
from commitlake.sources.tables import store_once

ISSUE_COMMENT = "IssueCommentEvent"
STAR = "WatchEvent"
RELATED = 10
#: Blocks of repositories that are compared with all others in a task each.
BLOCKS = 256
PEOPLE_AT_ONCE = 2_000


def issue_first_response(bronze: DataFrame, as_of=None) -> DataFrame:
    """Time from an issue's first opening to the first comment by anyone but its opener; null if unanswered."""
    doc = F.col("doc")
    payload = doc["payload"]
    opens = (doc["type"] == ISSUES) & (payload["action"] == "opened")
    comments = (doc["type"] == ISSUE_COMMENT) & (payload["action"] == "created")
    events = documents(bronze).where(opens | comments).select(
        as_long(doc["repo"]["id"]).alias("repo_id"),
        as_long(F.when(opens, payload["number"]).otherwise(payload["issue"]["number"])).alias("issue_number"),
        as_long(doc["actor"]["id"]).alias("person"),
        as_wallclock(doc["created_at"]).alias("time"),
        opens.alias("opens"),
    )
    known = events.where(F.col("repo_id").isNotNull() & F.col("issue_number").isNotNull() & F.col("person").isNotNull() & is_plausible(F.col("time"), as_of))
    known = store_once(known, "issue-events")
    issues = ["repo_id", "issue_number"]
    opened = known.where("opens").groupBy(*issues).agg(F.min(F.struct(F.col("time").alias("at"), F.col("person").alias("by"))).alias("opened"))
    answers = (
        known.where("not opens").join(opened, issues)
        .where((F.col("time") >= F.col("opened.at")) & (F.col("person") != F.col("opened.by")))
        .groupBy(*issues).agg(F.min("time").alias("first_response_at"))
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("opened.at"), F.col("first_response_at")) / F.lit(3_600_000_000.0)
    return opened.join(answers, issues, "left").select(
        *issues, F.col("opened.at").alias("opened_at"), F.col("opened.by").alias("opened_by"), "first_response_at", hours.alias("hours_to_response")
    )


def star_growth(bronze: DataFrame, as_of=None) -> DataFrame:
    """Stars per repository and week, from its first star to ``as_of``, with totals and changes.

    A person counts once per repository, in the week of their first star. One read
    of bronze yields the stars and each repository's last name. The window over a
    repository holds a row for each of its weeks with stars, however many people gave them.
    """
    doc = F.col("doc")
    events = documents(bronze).select(
        as_long(doc["repo"]["id"]).alias("repo_id"),
        F.when(doc["type"] == STAR, as_long(doc["actor"]["id"])).alias("person"),
        as_wallclock(doc["created_at"]).alias("time"),
        doc["repo"]["name"].alias("full_name"),
    ).where(F.col("repo_id").isNotNull() & is_plausible(F.col("time"), as_of))
    age = F.timestamp_diff("MICROSECOND", F.col("time"), as_of_literal(as_of))
    named = F.when(F.col("full_name").rlike(REPOSITORY_NAME), F.struct(age.alias("age"), "full_name"))
    people = events.groupBy("repo_id", "person").agg(F.min("time").alias("time"), F.min(named).alias("named"))
    starred = F.when(F.col("person").isNotNull(), week_start(F.col("time")).cast("date"))
    weeks = people.groupBy("repo_id", starred.alias("starred")).agg(F.count("person").alias("stars"), F.min("named").alias("named"))

    repository = Window.partitionBy("repo_id")
    in_order = repository.orderBy("starred")
    known = weeks.select(
        "repo_id", "starred", "stars",
        F.min("named").over(repository)["full_name"].alias("full_name"),
        F.sum("stars").over(in_order).alias("total_stars"),
        F.lead("starred").over(in_order).alias("next"),
        F.lag(F.struct("starred", "stars")).over(in_order).alias("before"),
    ).where("starred is not null")
    last = F.coalesce(F.date_sub("next", 7), week_start(as_of_literal(as_of)).cast("date"))
    filled = known.withColumn("week", F.explode(F.sequence("starred", last, F.expr("INTERVAL 7 DAYS"))))
    week_before = F.when(F.col("before.starred") == F.date_sub("week", 7), F.col("before.stars")).otherwise(0)
    return filled.select(
        "repo_id", "week", "full_name",
        F.when(F.col("week") == F.col("starred"), F.col("stars")).otherwise(0).alias("new_stars"),
        "total_stars",
        F.when(F.col("week") == F.col("starred"), F.col("stars") - week_before)
        .when(F.col("week") == F.date_add("starred", 7), -F.col("stars")).otherwise(0).alias("change"),
    )


def most_similar(blocks: pa.Table, most: int) -> pa.Table:
    """The ``most`` best related repositories of each repository in ``own``.

    Each row is a person: the repositories of this block (``own``), and all of theirs
    with the number of people of each. One repository is counted at a time, a piece
    of its people's lists after the other.
    """
    own, every, sizes = (blocks[name].combine_chunks() for name in ("own", "repositories", "sizes"))
    starts, ids, size_of = every.offsets.to_numpy(), every.values.to_numpy(), sizes.values.to_numpy()
    known, places = np.unique(ids, return_inverse=True)
    people_of = np.zeros(len(known), np.int64)
    people_of[places] = size_of
    holder = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
    mine = np.searchsorted(known, own.values.to_numpy())
    order = np.argsort(mine, kind="stable")
    mine, holder = mine[order], holder[order]
    counts = np.zeros(len(known), np.int64)
    found = []
    for people in np.split(np.arange(len(mine)), np.flatnonzero(np.diff(mine)) + 1) if len(mine) else []:
        one, seen = mine[people[0]], []
        for piece in np.array_split(holder[people], -(-len(people) // PEOPLE_AT_ONCE)):
            others, times = np.unique(np.concatenate([places[starts[p]:starts[p + 1]] for p in piece]), return_counts=True)
            counts[others] += times
            seen.append(others)
        others = np.unique(np.concatenate(seen))
        shared, counts[others] = counts[others], 0
        others, shared = others[others != one], shared[others != one]
        similarity = shared / (people_of[one] + people_of[others] - shared)
        best = np.lexsort((others, -shared, -similarity))[:most]
        found.append((np.full(len(best), known[one]), np.arange(1, len(best) + 1), known[others[best]], shared[best], similarity[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 5
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 4 + [pa.float64()])], ["repo_id", "rank", "related_repo_id", "shared_people", "similarity"])


def related_repositories(bronze: DataFrame, most: int = RELATED) -> DataFrame:
    """For each repository the ``most`` others whose people overlap most with its own, by Jaccard similarity.

    Accounts that any event shows with a login ending in ``[bot]`` are no people.
    Pairs of repositories are far more than memberships, so they are never shuffled:
    repositories are dealt into blocks, each person's list of repositories goes once to
    every block that has one of them, and a block counts and ranks on its own.
    """
    doc = F.col("doc")
    seen = documents(bronze).select(
        as_long(doc["repo"]["id"]).alias("repo_id"), as_long(doc["actor"]["id"]).alias("person"), F.coalesce(F.endswith(doc["actor"]["login"], F.lit("[bot]")), F.lit(False)).alias("is_bot")
    )
    active = store_once(seen.where("person is not null").groupBy("repo_id", "person").agg(F.bool_or("is_bot").alias("is_bot")), "active-people")
    people = active.where("repo_id is not null").join(active.where("is_bot").select("person").distinct(), "person", "left_anti")
    sizes = people.groupBy("repo_id").agg(F.count("*").alias("size"))
    lists = people.join(sizes, "repo_id").groupBy("person").agg(F.sort_array(F.collect_list(F.struct("repo_id", "size"))).alias("listed")).where(F.size("listed") > 1)
    lists = store_once(lists.select(F.col("listed.repo_id").alias("repositories"), F.col("listed.size").alias("sizes")), "lists-of-repositories")

    def block(repository):
        return F.pmod(F.xxhash64(repository), F.lit(BLOCKS))

    dealt = lists.withColumn("block", F.explode(F.array_distinct(F.transform("repositories", block))))
    dealt = dealt.select("block", F.filter("repositories", lambda r: block(r) == F.col("block")).alias("own"), "repositories", "sizes")
    schema = "repo_id long, rank long, related_repo_id long, shared_people long, similarity double"
    return dealt.groupBy("block").applyInArrow(lambda rows: most_similar(rows, most), schema)
