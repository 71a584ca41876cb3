"""Access-audit analytics: nested groups, permission classes, account attribution.

Inputs: memberships (user_name, user_kind, member_of as a comma-separated list),
group_parents (group_name is a member of parent), teams (team, division,
group_name, account, account_groups), path_inventory (path, owner, group_name,
mode, ...), sessions (a person taking a shared service account) and file_events
(audited operations by service accounts).

The operators report on access; they do not grant or enforce it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions import modes, paths
from lakeops.functions.dims import DEFAULT_BROADCAST_ROWS, hot_keys, lookup_join, salted_join, sized_broadcast
from lakeops.functions.groups import parse_group_list
from lakeops.functions.times import ntz_micros
from lakeops.session import work_root



def direct_groups(memberships: DataFrame) -> DataFrame:
    """One row per (user_name, group_name) of each user's own member_of list."""
    return memberships.select(
        "user_name", F.explode(parse_group_list(F.col("member_of"))).alias("group_name")
    ).distinct()


def group_edges(group_parents: DataFrame) -> DataFrame:
    """Distinct (group_name, parent) edges, NULL parents dropped."""
    return (
        group_parents.where(F.col("group_name").isNotNull() & F.col("parent").isNotNull())
        .select("group_name", "parent")
        .distinct()
    )


def group_closure(group_parents: DataFrame) -> DataFrame:
    """Every (group_name, ancestor, distance) reachable by one or more edges, with the
    fewest edges. A group reaches itself only through a cycle.

    Path doubling over the group graph: each round joins the known pairs with
    themselves (g reaches a in d1, a reaches b in d2, so g reaches b in
    d1 + d2) and keeps the shortest distance per pair, so after k rounds every
    shortest path of up to 2^k edges is known. Rounds stop when neither the
    pair count nor the distance total changes; cycles and repeated edges end
    the same way. The graph is a dimension (groups, not users), each round is
    checkpointed to the shared checkpoint folder, and a nesting depth of n needs
    about log2(n) + 1 rounds.
    """
    work_root(group_parents.sparkSession)
    reached = group_edges(group_parents).select(
        "group_name", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")
    ).checkpoint()
    state = reached.agg(F.count(F.lit(1)), F.sum("distance")).first()
    while True:
        right = reached.select(
            F.col("group_name").alias("_via"), F.col("ancestor").alias("_next"), F.col("distance").alias("_d2")
        )
        # The pair count is known from the previous round: broadcast only under the bound.
        if state[0] <= DEFAULT_BROADCAST_ROWS:
            right = F.broadcast(right)
        longer = reached.join(right, reached["ancestor"] == right["_via"]).select(
            "group_name", F.col("_next").alias("ancestor"), (F.col("distance") + F.col("_d2")).alias("distance")
        )
        merged = (
            reached.unionByName(longer)
            .groupBy("group_name", "ancestor")
            .agg(F.min("distance").cast("int").alias("distance"))
            .checkpoint()
        )
        new_state = merged.agg(F.count(F.lit(1)), F.sum("distance")).first()
        reached = merged
        if tuple(new_state) == tuple(state):
            return reached
        state = new_state


def effective_groups(memberships: DataFrame, group_parents: DataFrame) -> DataFrame:
    """Each user's direct (distance 0) and inherited groups with the fewest edges.

    Users are joined to the closure of their direct groups; the closure is a
    dimension of groups and is broadcast behind a size check.
    """
    direct = direct_groups(memberships)
    closure = group_closure(group_parents)
    inherited = direct.join(
        sized_broadcast(closure.withColumnRenamed("group_name", "_from")),
        F.col("group_name") == F.col("_from"),
    ).select("user_name", F.col("ancestor").alias("group_name"), "distance")
    everything = direct.withColumn("distance", F.lit(0)).unionByName(inherited)
    return everything.groupBy("user_name", "group_name").agg(F.min("distance").cast("int").alias("distance"))


def group_nesting_depth(group_parents: DataFrame) -> DataFrame:
    """For each group: number of ancestors, greatest shortest distance, and whether it
    lies on a cycle."""
    edges = group_edges(group_parents)
    groups = (
        edges.select("group_name")
        .unionByName(edges.select(F.col("parent").alias("group_name")))
        .unionByName(group_parents.where(F.col("group_name").isNotNull()).select("group_name"))
        .distinct()
    )
    closure = group_closure(group_parents)
    stats = closure.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("ancestors"),
        F.max("distance").alias("max_distance"),
        F.max(F.col("group_name") == F.col("ancestor")).alias("in_cycle"),
    )
    return groups.join(stats, "group_name", "left").select(
        "group_name",
        F.coalesce("ancestors", F.lit(0)).cast("long").alias("ancestors"),
        F.coalesce("max_distance", F.lit(0)).cast("int").alias("max_distance"),
        F.coalesce("in_cycle", F.lit(False)).alias("in_cycle"),
    )


def headcount_rollup(memberships: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct people and service accounts by team, by division and overall.

    A user belongs to a team when the team's group is among the user's direct
    groups. Teams and divisions without members show zeros.
    """
    member_groups = memberships.select(
        "user_name", "user_kind", F.explode(parse_group_list(F.col("member_of"))).alias("group_name")
    )
    team_groups = sized_broadcast(teams.select("division", "team", F.col("group_name").alias("_team_group")))
    # Inner join against the broadcast teams (memberships are streamed, never
    # shuffled for the lookup), plus one empty row per team so that teams and
    # divisions without members still appear with zeros.
    members = member_groups.join(team_groups, F.col("_team_group") == F.col("group_name")).select(
        "division", "team", "user_name", "user_kind"
    )
    empty = teams.select(
        "division", "team", F.lit(None).cast("string").alias("user_name"), F.lit(None).cast("string").alias("user_kind")
    )
    per_team = members.unionByName(empty)
    rolled = per_team.rollup("division", "team").agg(
        F.count_distinct(F.when(F.col("user_kind") == "person", F.col("user_name"))).alias("persons"),
        F.count_distinct(F.when(F.col("user_kind") == "service", F.col("user_name"))).alias("services"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "team").when(F.col("_gid") == 1, "division").otherwise("all")
    return rolled.select(level.alias("level"), "division", "team", "persons", "services")


def account_groups(teams: DataFrame) -> DataFrame:
    """Distinct (account, group_name) pairs allowed to use each service account."""
    return teams.select("account", F.explode("account_groups").alias("group_name")).distinct()


def authorize_sessions(sessions: DataFrame, user_groups: DataFrame, teams: DataFrame) -> DataFrame:
    """Whether each session's user held a group allowed to use the session's account.

    ``user_groups`` is effective_groups (user_name, group_name, ...). via_group is
    the allowed group with the smallest name. Groups are first reduced to one row
    per user and account, so sessions meet them in a single join and are never
    multiplied by their users' groups. Repeated session rows count once.
    """
    work_root(sessions.sparkSession)
    allowed = sized_broadcast(account_groups(teams))
    rights = (
        user_groups.join(allowed, "group_name")
        .groupBy(F.col("user_name").alias("_user"), F.col("account").alias("_account"))
        .agg(F.min("group_name").alias("via_group"))
        .checkpoint()
    )
    s = sessions.select("session_id", "user_name", "account").distinct()
    return lookup_join(s, rights, "user_name", "_user", also={"account": "_account"}, scanned=sessions).select(
        "session_id", "user_name", "account", F.col("via_group").isNotNull().alias("allowed"), "via_group"
    )


def distinct_events(file_events: DataFrame) -> DataFrame:
    """One row per event_id (repeated rows are identical copies)."""
    return file_events.dropDuplicates(["event_id"])


def effective_access(events: DataFrame, inventory: DataFrame, user_groups: DataFrame, scanned: DataFrame | None = None) -> DataFrame:
    """Allow or deny each event by the resource's owner, group and other bits.

    The first class that applies decides: owner (account is the owner), then
    group (the resource's group is among the account's groups), then other.
    Events on paths not in the inventory get class 'missing' and NULL allowed;
    a NULL mode gives the class and NULL allowed.

    The events meet the inventory on path in a shuffle join whose hot paths are
    salted and split many ways. Memberships are reduced to the accounts that
    occur in events; those few rows are broadcast, so events are not shuffled a
    second time. Accounts and hot paths are found in ``scanned``, the stored
    events before repeated rows are removed (by default ``events``).
    """
    work_root(events.sparkSession)
    scanned = events if scanned is None else scanned
    res = inventory.select(
        F.col("path").alias("_rpath"), F.col("owner"), F.col("group_name").alias("_rgroup"), F.col("mode")
    )
    acct_groups = (
        user_groups.select(F.col("user_name").alias("_gacct"), F.col("group_name").alias("_ggroup"))
        .distinct()
        .join(scanned.select(F.col("account").alias("_gacct")).distinct(), "_gacct", "left_semi")
        .withColumn("_in_group", F.lit(True))
        .checkpoint()
    )
    with_res = salted_join(events, res, "path", "_rpath", "left", hot=hot_keys(scanned, "path"))
    with_grp = lookup_join(with_res, acct_groups, "account", "_gacct", also={"_rgroup": "_ggroup"}, scanned=scanned)
    klass = F.when(F.col("_rpath").isNull(), "missing").otherwise(
        modes.access_class(F.col("account"), F.col("owner"), F.coalesce(F.col("_in_group"), F.lit(False)))
    )
    out = with_grp.withColumn("class", klass)
    bits = modes.class_bits(F.col("mode"), F.col("class"))
    need = modes.needed_bit(F.col("action"))
    allowed = F.when(F.col("class") == "missing", F.lit(None).cast("boolean")).otherwise(bits.bitwiseAND(need) != 0)
    return out.select("event_id", "account", "path", "action", "class", allowed.alias("allowed"))


def access_matrix(inventory: DataFrame, teams: DataFrame, user_groups: DataFrame, max_segments: int = 4) -> DataFrame:
    """Resource by team grid of 'rwx' strings for each team's service account.

    Resources are directories with at most ``max_segments`` segments. Few of them differ in owner,
    group and mode, so every such combination is judged once for all teams, and the
    resources look their row of the grid up.
    """
    resources = inventory.where(
        (F.col("kind") == "dir") & (F.size(paths.segments(F.col("path"))) <= max_segments)
    ).select("path", "owner", F.col("group_name").alias("_rgroup"), "mode")
    key = ["owner", "_rgroup", "mode"]
    principals = teams.agg(F.collect_list(F.struct("team", "account")).alias("_teams")).withColumn("_all", F.lit(1))
    kinds = resources.select(*key).distinct().withColumn("_all", F.lit(1)).join(F.broadcast(principals), "_all")
    grid = kinds.select(*key, F.explode("_teams").alias("_p")).select(*key, "_p.team", "_p.account")
    acct_groups = user_groups.join(
        teams.select(F.col("account").alias("user_name")), "user_name", "left_semi"
    ).select(F.col("user_name").alias("_gacct"), F.col("group_name").alias("_ggroup")).distinct()
    acct_groups = sized_broadcast(acct_groups.withColumn("_in_group", F.lit(True)))
    judged = grid.join(
        acct_groups, (F.col("account") == F.col("_gacct")) & (F.col("_rgroup") == F.col("_ggroup")), "left"
    ).withColumn("class", modes.access_class(F.col("account"), F.col("owner"), F.coalesce(F.col("_in_group"), F.lit(False))))
    perms = F.when(F.col("mode").isNull(), F.lit(None).cast("string")).otherwise(
        modes.rwx_string(modes.class_bits(F.col("mode"), F.col("class")))
    )
    rows = judged.groupBy(*key).agg(F.collect_list(F.struct("team", "class", perms.alias("perms"))).alias("_row"))
    rows = sized_broadcast(rows.toDF(*(f"_{c}_of" for c in key), "_row"))
    same = F.lit(True)
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}_of"))
    return resources.join(rows, same).select("path", F.inline("_row"))


def inherited_group(inventory: DataFrame) -> DataFrame:
    """The group each entry should carry given its parent's setgid bit, and whether it does."""
    child = inventory.select("path", "group_name", paths.parent_path(F.col("path")).alias("_parent"))
    parents = inventory.where(modes.has_setgid(F.col("mode"))).select(
        F.col("path").alias("_ppath"), F.col("group_name").alias("expected_group")
    )
    # A directory with a large share of all entries is a hot key: salted.
    return salted_join(child, parents, "_parent", "_ppath", "inner").select(
        "path", "group_name", "expected_group", (F.col("group_name") == F.col("expected_group")).alias("matches")
    )


def attribute_file_events(events: DataFrame, sessions: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """As-of attribution: the latest session of the same account at or before each
    event and at most ``tolerance_seconds`` earlier (inclusive); ties go to the
    highest session_id; no candidate gives NULL session_id and user_name.

    Events and sessions are bucketed by account and tolerance-wide time bucket;
    each session is also copied into the next bucket, so every candidate of an
    event shares its (account, bucket). One window per (account, bucket) carries
    the latest session forward, so no account's whole history lands in one task
    and no event-session pairs are formed. Extra event columns are kept.
    """
    def bucket(c: str):
        return F.floor(ntz_micros(F.col(c)) / F.lit(tolerance_seconds * 1_000_000))

    ev = events.withColumn("_bucket", bucket("ts")).withColumn("_is_event", F.lit(1))
    ses = sessions.select(
        F.col("account"),
        F.col("ts").alias("_sts"),
        F.col("session_id").alias("_sid"),
        F.col("user_name").alias("_suser"),
    ).withColumn("_b0", bucket("_sts"))
    ses = ses.select("*", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)).alias("_bucket")).drop("_b0")
    ses_rows = ses.select(
        "account", "_bucket", F.col("_sts").alias("_order_ts"), F.lit(0).alias("_is_event"),
        F.struct(F.col("_sts").alias("ts"), F.col("_sid").alias("session_id"), F.col("_suser").alias("user_name")).alias("_session"),
    )
    ev_cols = [c for c in events.columns]
    ev_rows = ev.select(
        "account", "_bucket", F.col("ts").alias("_order_ts"), "_is_event",
        F.lit(None).cast("struct<ts:timestamp_ntz,session_id:bigint,user_name:string>").alias("_session"),
        F.struct(*[F.col(c) for c in ev_cols]).alias("_event"),
    )
    ses_rows = ses_rows.withColumn("_event", F.lit(None).cast(ev_rows.schema["_event"].dataType))
    both = ev_rows.unionByName(ses_rows)
    w = (
        Window.partitionBy("account", "_bucket")
        .orderBy("_order_ts", "_is_event", F.col("_session.session_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.withColumn("_last", F.last("_session", ignorenulls=True).over(w)).where(F.col("_is_event") == 1)
    limit = F.col("_event.ts") - F.make_dt_interval(secs=F.lit(tolerance_seconds))
    hit = F.col("_last").isNotNull() & (F.col("_last.ts") >= limit)
    return carried.select(
        "_event.*",
        F.when(hit, F.col("_last.session_id")).alias("session_id"),
        F.when(hit, F.col("_last.user_name")).alias("user_name"),
    )


def team_of_account(teams: DataFrame) -> DataFrame:
    return teams.select("account", F.col("team").alias("actor_team"))


def owner_team_key(teams: DataFrame) -> DataFrame:
    return teams.select(paths.team_root(F.col("division"), F.col("team")).alias("_area"), F.col("team").alias("owner_team"))


def with_teams(events: DataFrame, teams: DataFrame) -> DataFrame:
    """Add actor_team (team of the account) and owner_team (team whose area lies
    strictly above the path). Teams are a broadcast dimension."""
    area = F.when(paths.strictly_below_team_area(F.col("path")), paths.team_area_key(F.col("path")))
    e = events.withColumn("_area", area)
    e = e.join(sized_broadcast(team_of_account(teams)), "account", "left")
    return e.join(sized_broadcast(owner_team_key(teams)), "_area", "left").drop("_area")


def cross_team_attempts(events: DataFrame, teams: DataFrame) -> DataFrame:
    """Denied events by one team's account on another team's area of the lake."""
    denied = distinct_events(events).where(F.col("denied") == F.lit(True))
    tagged = with_teams(denied, teams)
    return tagged.where(
        F.col("actor_team").isNotNull() & F.col("owner_team").isNotNull() & (F.col("actor_team") != F.col("owner_team"))
    ).select("event_id", "ts", "account", "actor_team", "owner_team", "path", "action")


def team_access_review(events: DataFrame, sessions: DataFrame, teams: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Per team and month: events, denials, cross-team denials and attributed events.

    One pass: distinct events are attributed (as-of window), tagged with actor
    and owner teams through broadcasts, and aggregated once.
    """
    attributed = attribute_file_events(distinct_events(events), sessions, tolerance_seconds)
    tagged = with_teams(attributed, teams).where(F.col("actor_team").isNotNull())
    denied = F.col("denied") == F.lit(True)
    cross = denied & F.col("owner_team").isNotNull() & (F.col("owner_team") != F.col("actor_team"))
    return tagged.groupBy(F.col("actor_team").alias("team"), F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(denied).alias("denied"),
        F.count_if(cross).alias("cross_team_denied"),
        F.count_if(F.col("session_id").isNotNull()).alias("attributed"),
    )


def session_overlaps(sessions: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Pairs of sessions on the same account by two different people at most
    ``tolerance_seconds`` apart.

    Sessions are keyed by (account, time bucket of the tolerance's width); the
    other side is copied into the neighbouring buckets, so each qualifying pair
    meets in exactly one bucket and only sessions within one bucket of each
    other are compared.
    """
    width = tolerance_seconds * 1_000_000
    micros = ntz_micros(F.col("ts"))
    s = sessions.where(F.col("user_name").isNotNull()).select(
        "account", "session_id", "user_name", "ts", F.floor(micros / F.lit(width)).alias("_bucket")
    )
    a = s.select(
        "account", F.col("session_id").alias("session_a"), F.col("user_name").alias("user_a"),
        F.col("ts").alias("_ta"), "_bucket",
    )
    b = s.select(
        F.col("account").alias("_bacct"), F.col("session_id").alias("session_b"), F.col("user_name").alias("user_b"),
        F.col("ts").alias("_tb"),
        F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)).alias("_bb"),
    )
    pairs = a.join(
        b,
        (F.col("account") == F.col("_bacct")) & (F.col("_bucket") == F.col("_bb"))
        & (F.col("session_a") < F.col("session_b")) & (F.col("user_a") != F.col("user_b")),
    )
    gap = F.abs(F.timestamp_diff("SECOND", F.col("_ta"), F.col("_tb")))
    exact_gap = F.abs(F.timestamp_diff("MICROSECOND", F.col("_ta"), F.col("_tb")))
    return pairs.where(exact_gap <= F.lit(width)).select(
        "account", "session_a", "session_b", "user_a", "user_b", gap.cast("long").alias("gap_seconds")
    )


def approx_distinct_paths(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per account and month: exact distinct events and an HyperLogLog++ estimate of
    distinct paths (mergeable partial aggregates, so a hot account is no skew)."""
    return (
        distinct_events(events)
        .groupBy("account", F.trunc(F.to_date("ts"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("path", rsd).alias("approx_paths"))
    )


def hot_paths(events: DataFrame, k: int = 20) -> DataFrame:
    """The k paths with the most distinct events; ties by path in binary order."""
    per_path = distinct_events(events).groupBy("path").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("denied") == F.lit(True)).alias("denied"),
        F.count_distinct("account").alias("accounts"),
    )
    order = [F.col("events").desc(), F.col("path").asc()]
    top = per_path.orderBy(*order).limit(k)
    # k rows at most reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "path", "events", "denied", "accounts")


def account_activity_sessions(events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Sessionize each account's distinct file events: a gap over ``gap_seconds``
    starts a new session. Columns: account, session_no (1.. per account in time
    order), session_start, session_end, events, denied.

    A plain window over each account's whole history would put a busy account
    in one task. Instead events are ordered within (account, time bucket)
    windows; a per-bucket summary (one row per active account-bucket, so small)
    decides whether a bucket's first event continues the previous bucket's last
    session and how many sessions start before each bucket. Session numbers are
    the bucket offset plus the running count inside the bucket.
    """
    gap = gap_seconds * 1_000_000
    width = bucket_seconds * 1_000_000
    e = distinct_events(events).select("event_id", "account", "ts", "denied", ntz_micros(F.col("ts")).alias("_us"))
    e = e.withColumn("_b", F.floor(F.col("_us") / F.lit(width)))
    in_bucket = Window.partitionBy("account", "_b").orderBy("_us", "event_id")
    e = e.withColumn("_prev", F.lag("_us").over(in_bucket))
    e = e.withColumn("_local_new", F.col("_prev").isNotNull() & ((F.col("_us") - F.col("_prev")) > gap))
    per_bucket = e.groupBy("account", "_b").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.count_if(F.col("_local_new")).alias("_local_starts"),
    )
    # One row per active account-bucket: small even for a busy account.
    by_bucket = Window.partitionBy("account").orderBy("_b")
    per_bucket = per_bucket.withColumn("_prev_last", F.lag("_last").over(by_bucket)).withColumn(
        "_first_new", F.col("_prev_last").isNull() | ((F.col("_first") - F.col("_prev_last")) > gap)
    ).withColumn("_starts", F.col("_local_starts") + F.col("_first_new").cast("long"))
    per_bucket = per_bucket.withColumn(
        "_offset",
        F.coalesce(F.sum("_starts").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("account", "_b", "_first_new", "_offset")
    tagged = e.join(per_bucket, ["account", "_b"])
    is_new = F.when(F.col("_prev").isNull(), F.col("_first_new")).otherwise(F.col("_local_new"))
    tagged = tagged.withColumn("_new", is_new.cast("long"))
    running = Window.partitionBy("account", "_b").orderBy("_us", "event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = tagged.withColumn("session_no", F.col("_offset") + F.sum("_new").over(running))
    return tagged.groupBy("account", "session_no").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("denied") == F.lit(True)).alias("denied"),
    )


def denied_bursts(events: DataFrame, window_minutes: int = 10, factor: float = 3.0, min_denied: int = 2) -> DataFrame:
    """Windows in which an account's denied events reach ``factor`` times its own
    median per window (and at least ``min_denied``): a batch view of the
    denied-event alerts that adapts to each account's usual level.

    Columns: account, window_start, denied, total, account_median. Counts are
    aggregated per (account, window) first; the median then runs over one row
    per active window of the account, a number bounded by the calendar.
    """
    width = window_minutes * 60 * 1_000_000
    start_us = F.floor(ntz_micros(F.col("ts")) / F.lit(width)) * F.lit(width)
    from lakeops.functions.times import ntz_from_micros

    per_window = distinct_events(events).groupBy("account", ntz_from_micros(start_us).alias("window_start")).agg(
        F.count_if(F.col("denied") == F.lit(True)).alias("denied"), F.count(F.lit(1)).alias("total")
    )
    medians = per_window.groupBy("account").agg(F.percentile("denied", 0.5).alias("account_median"))
    return per_window.join(medians, "account").where(
        (F.col("denied") >= F.lit(min_denied)) & (F.col("denied") >= F.lit(factor) * F.col("account_median"))
    ).select("account", "window_start", "denied", "total", "account_median")


def reachable_accounts(memberships: DataFrame, group_parents: DataFrame, teams: DataFrame) -> DataFrame:
    """Every service account a person can get into, with the fewest takes (``hops``) needed.

    A person takes an account when one of their groups, nested ones included, is allowed to
    use it. Whoever holds an account also has that account's own groups, which may open more.
    What a group opens is worked out once over groups and accounts, both dimensions, and then
    looked up for each person's own groups.
    """
    nesting = group_closure(group_parents).select("group_name", "ancestor")
    allowed = account_groups(teams).where("group_name is not null and account is not null")
    inherited = nesting.join(sized_broadcast(allowed.withColumnRenamed("group_name", "ancestor")), "ancestor")
    opens = allowed.unionByName(inherited.select("account", "group_name")).distinct()
    holders = memberships.join(
        sized_broadcast(allowed.select(F.col("account").alias("user_name")).distinct()), "user_name", "left_semi"
    )
    takes = direct_groups(holders).join(sized_broadcast(opens), "group_name")
    onward = group_closure(takes.select(F.col("user_name").alias("group_name"), F.col("account").alias("parent"))).select(
        F.col("group_name").alias("account"), F.col("ancestor").alias("next_account"), "distance"
    )
    later = opens.join(sized_broadcast(onward), "account").select(
        "group_name", F.col("next_account").alias("account"), (F.col("distance") + 1).alias("hops")
    )
    reach = opens.withColumn("hops", F.lit(1)).unionByName(later).groupBy("group_name", "account").agg(F.min("hops").alias("hops"))
    persons = direct_groups(memberships.where("user_kind = 'person'"))
    return persons.join(sized_broadcast(reach), "group_name").groupBy("user_name", "account").agg(
        F.min("hops").cast("int").alias("hops")
    )


def access_recertification(memberships: DataFrame, group_parents: DataFrame, teams: DataFrame, sessions: DataFrame) -> DataFrame:
    """reachable_accounts with each person's use of the account: sessions and the latest one.

    Rights without sessions are candidates for withdrawal. Sessions on accounts out of a
    person's reach are not part of the report.
    """
    used = sessions.groupBy("user_name", "account").agg(F.count(F.lit(1)).alias("sessions"), F.max("ts").alias("last_used"))
    return reachable_accounts(memberships, group_parents, teams).join(used, ["user_name", "account"], "left").select(
        "user_name", "account", "hops", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), "last_used"
    )


# File operations that change a file or its rights.
CHANGING_ACTIONS = ("write", "delete", "chmod")


def last_file_changes(inventory: DataFrame, events: DataFrame, sessions: DataFrame, user_groups: DataFrame, teams: DataFrame,
                      tolerance_seconds: int = 3600) -> DataFrame:
    """For every file: its changes, the last one with the person behind it, and how many lacked permission.

    A change is a distinct event that was not denied. It belongs to the session that
    ``attribute_file_events`` gives it; it lacks permission if that session's user may not use
    the account. Changes are summed up by path before they meet the inventory.
    """
    changes = distinct_events(events.where(F.col("action").isin(*CHANGING_ACTIONS) & (F.col("denied") == F.lit(False))))
    changes = attribute_file_events(changes.select("event_id", "ts", "account", "path"), sessions, tolerance_seconds)
    rights = authorize_sessions(sessions, user_groups, teams).select(F.col("session_id").alias("_sid"), "allowed")
    judged = lookup_join(changes, rights, "session_id", "_sid", scanned=sessions)
    last = F.max_by(F.struct("ts", "account", "user_name", "allowed"), F.struct("ts", "event_id"))
    by_path = judged.groupBy(F.col("path").alias("_changed")).agg(
        F.count(F.lit(1)).alias("changes"), last.alias("last"), F.count_if(~F.col("allowed")).alias("unauthorized_changes")
    )
    files = inventory.where("kind = 'file'").select("path")
    return files.join(by_path, files["path"] == by_path["_changed"], "left").select(
        "path", F.coalesce("changes", F.lit(0)).alias("changes"), F.col("last.ts").alias("changed_at"), "last.account",
        "last.user_name", "last.allowed", F.coalesce("unauthorized_changes", F.lit(0)).alias("unauthorized_changes"),
    )


def _numbered_rights(inventory: DataFrame, accounts: DataFrame, user_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The inventory with the number of each entry's rights (``right``) and of who may enter it (``gate``), and
    the accounts behind these numbers: ``readers``, ``writers`` and ``enterers`` of each ``right``.

    An owner that is none of the accounts counts like no owner, and a group without any of them like no group, so there are
    few rights however many people own files. A mode that is NULL or not octal permits nothing.
    """
    member = user_groups.join(sized_broadcast(accounts), F.col("user_name") == F.col("account"), "left_semi")
    member = member.select(F.col("user_name").alias("_user"), F.col("group_name").alias("_member_of")).distinct().checkpoint()
    entries = inventory.where(F.col("mode").rlike(r"\A[0-7]+\z"))
    entries = entries.join(sized_broadcast(accounts.select(F.col("account").alias("_owner"))), F.col("owner") == F.col("_owner"), "left")
    groups = member.select(F.col("_member_of").alias("_group")).distinct()
    entries = entries.join(sized_broadcast(groups), F.col("group_name") == F.col("_group"), "left")

    key = ["_owner", "_group", "mode"]
    grid = entries.select(*key).distinct().crossJoin(sized_broadcast(accounts))
    judged = grid.join(sized_broadcast(member), (F.col("account") == F.col("_user")) & (F.col("_group") == F.col("_member_of")), "left")
    bits = modes.class_bits(F.col("mode"), modes.access_class(F.col("account"), F.col("_owner"), F.col("_user").isNotNull()))

    def holders(bit: int) -> Column:
        return F.array_sort(F.collect_set(F.when(bits.bitwiseAND(bit) != 0, F.col("account"))))

    rights = judged.groupBy(*key).agg(
        holders(modes.READ).alias("readers"), holders(modes.WRITE).alias("writers"), holders(modes.EXEC).alias("enterers")
    )
    rights = rights.withColumn("right", F.monotonically_increasing_id()).checkpoint()
    numbers = rights.withColumn("gate", F.min("right").over(Window.partitionBy("enterers")))
    numbers = sized_broadcast(numbers.select(*(F.col(c).alias(f"{c}_of_right") for c in key), "right", "gate"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of_right")) for c in key]
    numbered = entries.join(numbers, same).drop(*key, *(f"{c}_of_right" for c in key))
    return numbered, rights.select("right", "readers", "writers", "enterers")


def person_data_reach(inventory: DataFrame, teams: DataFrame, memberships: DataFrame, group_parents: DataFrame) -> DataFrame:
    """Per person and team area, the files that the person can read or change through any service account.

    Files are summed up by team and the accounts that reach them before persons come in, and
    persons with the same accounts are treated as one, so no person is ever paired with files.
    Until then, entries carry the numbers of their rights instead of lists of accounts.
    """
    work_root(inventory.sparkSession)
    reach = reachable_accounts(memberships, group_parents, teams)
    persons = reach.groupBy("user_name").agg(F.array_sort(F.collect_set("account")).alias("accounts")).checkpoint()
    accounts = persons.select(F.explode("accounts").alias("account")).distinct().checkpoint()
    holders = memberships.join(sized_broadcast(accounts), F.col("user_name") == F.col("account"), "left_semi")
    entries, rights = _numbered_rights(inventory, accounts, effective_groups(holders, group_parents))

    # A directory is open to the accounts that can enter it and every listed directory above it.
    segments = paths.segments(F.col("path"))
    above = F.transform(F.sequence(F.lit(1), F.size(segments)), lambda n: paths.join_segments(F.slice(segments, F.lit(1), n)))
    folders = entries.where("kind = 'dir'")
    steps = folders.select(F.col("path").alias("_folder"), F.size(segments).alias("_depth"), F.explode(above).alias("_step"))
    steps = steps.join(folders.select("path", "gate"), F.col("_step") == F.col("path"))
    opened = steps.groupBy("_folder", "_depth").agg(F.count(F.lit(1)).alias("_listed"), F.array_sort(F.collect_set("gate")).alias("_gates"))
    opened = opened.where(F.col("_listed") == F.col("_depth")).select("_folder", "_gates").checkpoint()

    files = entries.where("kind = 'file'").withColumn("_parent", paths.parent_path(F.col("path"))).withColumn("_area", paths.team_area_key(F.col("path")))
    files = files.where(paths.strictly_below_team_area(F.col("path"))).join(sized_broadcast(owner_team_key(teams)), "_area")
    files = files.select(F.col("owner_team").alias("team"), "right", "size_bytes", "_parent")
    found = lookup_join(files, opened, "_parent", "_folder", "inner", scanned=inventory.select(paths.parent_path(F.col("path")).alias("_parent")))
    found = found.groupBy("team", "right", "_gates").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.coalesce("size_bytes", F.lit(0))).alias("bytes")
    ).checkpoint()

    ways = found.select("_gates").distinct().select("_gates", F.explode("_gates").alias("right"))
    ways = ways.join(sized_broadcast(rights.select("right", "enterers")), "right").groupBy("_gates").agg(F.collect_list("enterers").alias("_all"))
    ways = ways.select("_gates", F.reduce("_all", F.col("_all")[0], F.array_intersect).alias("_open"))
    alike = found.join(sized_broadcast(rights.drop("enterers")), "right").join(ways, "_gates").groupBy(
        "team", F.array_sort(F.array_intersect("readers", "_open")).alias("readers"),
        F.array_sort(F.array_intersect("writers", "_open")).alias("writers"),
    ).agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    alike = alike.withColumn("_kind", F.monotonically_increasing_id()).checkpoint()

    users = persons.select("accounts").distinct().select("accounts", F.explode("accounts").alias("account"))
    able = alike.select("*", F.explode(F.array_union("readers", "writers")).alias("account"))
    able = able.join(sized_broadcast(users), "account").groupBy("accounts", "team", "_kind", "files", "bytes").agg(
        F.max(F.array_contains("readers", F.col("account"))).alias("reads"), F.max(F.array_contains("writers", F.col("account"))).alias("writes")
    )

    def total(column: str, flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col(column)).otherwise(F.lit(0)))

    totals = able.groupBy("accounts", "team").agg(
        total("files", "reads").alias("readable_files"), total("bytes", "reads").alias("readable_bytes"),
        total("files", "writes").alias("changeable_files"),
    )
    return persons.join(totals, "accounts").select("user_name", "team", "readable_files", "readable_bytes", "changeable_files")
