"""Operators over REST list pages and record replies.

``list_pages`` holds one row per list request of an extraction run (its ids
and reported total); ``api_replies`` one row per record fetch attempt (status
and body).  A run is ``(account, run_date, run_attempt)``; a reply belongs to
the latest run of its account that had started by the time of the request.

Assigning replies to runs is an as-of join.  Runs are few per account and
day, so replies join them on ``(account, request day)`` (an equi-join that
AQE may broadcast when small or split when skewed); a reply made before the
day's first run takes the latest run of an earlier day, found on the small
table of runs and request days.  No step groups a whole account into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftway.functions.jsonconform import has_duplicate_keys, member, parse_object
from driftway.functions.text import last_path_part
from driftway.functions.timecols import micros

RUN = ["account", "run_date", "run_attempt"]
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def distinct_replies(api_replies: DataFrame) -> DataFrame:
    """One row per ``reply_id`` (a delivery repeated with the same id is a copy)."""
    return api_replies.dropDuplicates(["reply_id"])


def is_success(status: str | Column = "status_code", body: str | Column = "body") -> Column:
    """A reply succeeds when its status is 200 and its body parses as one JSON object."""
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    return F.coalesce((s == 200) & parse_object(b).isNotNull(), F.lit(False))


def with_record_id(replies: DataFrame) -> DataFrame:
    """Add ``id``: the text after the last '/' of the record URL."""
    return replies.withColumn("id", last_path_part("url"))


def runs(list_pages: DataFrame) -> DataFrame:
    """One row per run with the time of its earliest page request."""
    return list_pages.groupBy(*RUN).agg(F.min("requested_at").alias("run_start"))


def assign_runs(replies: DataFrame, list_pages: DataFrame) -> DataFrame:
    """Add ``run_date`` and ``run_attempt``: the latest run of the account started by ``requested_at``.

    Replies requested before any run of their account are dropped.
    """
    r = runs(list_pages).withColumn("_day", F.to_date("run_start"))
    rep = replies.withColumn("_day", F.to_date("requested_at"))
    run_struct = F.struct("run_start", "run_date", "run_attempt")
    same_day = (rep.select("reply_id", "account", "_day", "requested_at")
                .join(r, ["account", "_day"])
                .filter(F.col("run_start") <= F.col("requested_at"))
                .groupBy("reply_id").agg(F.max(run_struct).alias("_same")))
    # Latest run started on an earlier day, per (account, request day): a
    # running max over the small union of runs and request days.
    days = rep.select("account", "_day").distinct()
    marks = (days.select("account", F.col("_day").cast("timestamp_ntz").alias("_t"), F.lit(0).alias("_kind"),
                         F.lit(None).cast(r.select(run_struct.alias("s")).schema["s"].dataType).alias("_run"),
                         "_day")
             .unionByName(r.select("account", F.col("run_start").alias("_t"), F.lit(1).alias("_kind"),
                                   run_struct.alias("_run"), F.lit(None).cast("date").alias("_day"))))
    upto = Window.partitionBy("account").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    prior = (marks.withColumn("_prior", F.last("_run", ignorenulls=True).over(upto))
             .filter(F.col("_kind") == 0).select("account", "_day", "_prior"))
    chosen = (rep.join(same_day, "reply_id", "left").join(prior, ["account", "_day"], "left")
              .withColumn("_run", F.coalesce("_same", "_prior"))
              .filter(F.col("_run").isNotNull()))
    return (chosen.withColumn("run_date", F.col("_run.run_date"))
            .withColumn("run_attempt", F.col("_run.run_attempt"))
            .drop("_same", "_prior", "_run", "_day"))


def page_ids(list_pages: DataFrame) -> DataFrame:
    """One row per id occurrence on the pages of each run and entity."""
    return (list_pages.select(*RUN, "entity", "request_id", F.explode("ids").alias("id")))


def _base_url(account: Column) -> Column:
    return F.concat(F.lit("https://"), F.lower(account), F.lit(".erp-api.example/services/rest/record/v1/"))


def rest_list_scan(list_pages: DataFrame) -> DataFrame:
    """One row per distinct listed id of every run and entity, with its record URL.

    A run with a refused page (NULL total) yields nothing, as the extractor
    fails such a run.
    """
    per_run = (list_pages.groupBy(*RUN, "entity")
               .agg(F.count(F.lit(1)).alias("pages"), F.max("total_results").alias("total_results"),
                    F.count(F.when(F.col("total_results").isNull(), 1)).alias("_refused")))
    ok_runs = per_run.filter(F.col("_refused") == 0).drop("_refused")
    ids = page_ids(list_pages).select(*RUN, "entity", "id").distinct()
    return (ids.join(ok_runs, RUN + ["entity"])
            .select("account", "entity", "run_date", "run_attempt", "id",
                    F.concat(_base_url(F.col("account")), F.col("entity"), F.lit("/"), F.col("id")).alias("url"),
                    "pages", "total_results"))


REST_LIST_SCAN_SQL = """
WITH p AS (SELECT account, entity, run_date, run_attempt, count(*) AS pages, max(total_results) AS total_results,
                  count(*) FILTER (WHERE total_results IS NULL) AS refused
           FROM list_pages GROUP BY ALL),
i AS (SELECT DISTINCT account, entity, run_date, run_attempt, unnest(ids) AS id FROM list_pages)
SELECT i.account, i.entity, i.run_date, i.run_attempt, i.id,
       'https://' || lower(i.account) || '.erp-api.example/services/rest/record/v1/' || i.entity || '/' || i.id AS url,
       p.pages, p.total_results
FROM i JOIN p USING (account, entity, run_date, run_attempt) WHERE p.refused = 0
"""


def rest_detail_lookup(api_replies: DataFrame) -> DataFrame:
    """First-round fetches: one row per reply with the body, or the error body and its URL."""
    r = with_record_id(distinct_replies(api_replies.filter(F.col("attempt") == 1)))
    ok = is_success()
    return r.select("reply_id", "account", "entity", "id", "url", F.col("status_code").alias("status"),
                    ok.alias("ok"), "body", F.when(~ok, F.col("url")).alias("error_url"))


def retry_outcomes(api_replies: DataFrame, list_pages: DataFrame) -> DataFrame:
    """Per run and URL: attempts up to the first success, final outcome and status.

    Rounds are attempt numbers 1 to 6; a URL is asked again only while it has
    no success, so attempts after the first success are not counted.
    """
    r = assign_runs(with_record_id(distinct_replies(api_replies)), list_pages).withColumn("_ok", is_success())
    key = RUN + ["url"]
    first_ok = (r.filter("_ok").groupBy(*key)
                .agg(F.min(F.struct("attempt", "reply_id", "status_code")).alias("_first")))
    j = r.join(first_ok, key, "left")
    counted = j.filter(F.col("_first").isNull() | (F.col("attempt") <= F.col("_first.attempt")))
    return (counted.groupBy(*key)
            .agg(F.max("entity").alias("entity"), F.max("id").alias("id"),
                 F.count_distinct("attempt").cast("int").alias("attempts"),
                 F.max(F.col("_first").isNotNull()).alias("_any_ok"),
                 F.max(F.col("_first.status_code")).alias("_ok_status"),
                 F.max(F.struct("attempt", "reply_id", "status_code")).alias("_last")))


def retry_failed_lookups(api_replies: DataFrame, list_pages: DataFrame) -> DataFrame:
    """One final outcome per fetched record of a run: ok, or dead after all rounds."""
    o = retry_outcomes(api_replies, list_pages)
    return o.select("account", "run_date", "run_attempt", "entity", "id", "url", "attempts",
                    F.when(F.col("_any_ok"), "ok").otherwise("dead").alias("outcome"),
                    F.when(F.col("_any_ok"), F.col("_ok_status")).otherwise(F.col("_last.status_code"))
                    .alias("final_status"))


def error_title(body: Column) -> Column:
    """The ``title`` of an error body when it is a JSON object with a text title."""
    v = F.try_parse_json(body)
    t = F.try_variant_get(v, "$.title", "string")
    is_text = F.schema_of_variant(F.variant_get(v, "$.title", "variant")) == "STRING"
    return F.when(F.coalesce(is_text, F.lit(False)) & parse_object(body).isNotNull(), t)


def dead_letters(api_replies: DataFrame, list_pages: DataFrame) -> DataFrame:
    """Every record of a run that still failed after all rounds, with its last error."""
    r = assign_runs(with_record_id(distinct_replies(api_replies)), list_pages).withColumn("_ok", is_success())
    key = RUN + ["url"]
    per = (r.groupBy(*key)
           .agg(F.max("_ok").alias("_any_ok"), F.max("entity").alias("entity"), F.max("id").alias("id"),
                F.count_distinct("attempt").cast("int").alias("attempts"),
                F.max(F.struct("attempt", "reply_id", "status_code", "body")).alias("_last")))
    return (per.filter(~F.col("_any_ok"))
            .select("account", "run_date", "run_attempt", "entity", "id", "url", "attempts",
                    F.col("_last.status_code").alias("last_status"),
                    error_title(F.col("_last.body")).alias("error_title"),
                    F.col("_last.body").alias("last_body")))


def run_entity_report(list_pages: DataFrame, api_replies: DataFrame) -> DataFrame:
    """Per run and entity: listed, fetched, landed and lost ids, and the requests made."""
    per_run = (list_pages.groupBy(*RUN, "entity")
               .agg(F.count(F.lit(1)).alias("_pages"), F.max("total_results").alias("total_results"),
                    F.max(F.col("total_results").isNull()).alias("refused")))
    listed_ids = page_ids(list_pages).select(*RUN, "entity", "id").distinct()
    replies = (assign_runs(with_record_id(distinct_replies(api_replies)), list_pages)
               .withColumn("_ok", is_success()))
    req = replies.groupBy(*RUN, "entity").agg(F.count(F.lit(1)).alias("_replies"))
    per_id = (replies.groupBy(*RUN, "entity", "id").agg(F.max("_ok").alias("_ok"))
              .join(listed_ids, RUN + ["entity", "id"], "left_semi")
              .groupBy(*RUN, "entity")
              .agg(F.count(F.lit(1)).alias("fetched"), F.count(F.when(F.col("_ok"), 1)).alias("landed")))
    listed = listed_ids.groupBy(*RUN, "entity").agg(F.count(F.lit(1)).alias("_listed"))
    j = (per_run.join(listed, RUN + ["entity"], "left").join(per_id, RUN + ["entity"], "left")
         .join(req, RUN + ["entity"], "left"))
    zero = F.lit(0).cast("bigint")
    fetched = F.coalesce("fetched", zero)
    landed = F.coalesce("landed", zero)
    return j.select(
        "account", "entity", "run_date", "run_attempt", "refused", "total_results",
        F.when(F.col("refused"), zero).otherwise(F.coalesce("_listed", zero)).alias("listed"),
        fetched.alias("fetched"), landed.alias("landed"), (fetched - landed).alias("dead"),
        (F.col("_pages") + F.coalesce("_replies", zero)).alias("requests"))


def api_call_budget(list_pages: DataFrame, api_replies: DataFrame) -> DataFrame:
    """API calls each run made against what it needed: probe, pages of 1000, records, retries."""
    pages = (list_pages.groupBy(*RUN, "entity")
             .agg(F.coalesce(F.max("total_results"), F.lit(0)).alias("_n"),
                  F.count(F.lit(1)).alias("page_calls"),
                  F.min("requested_at").alias("_p0"), F.max("requested_at").alias("_p1")))
    replies = assign_runs(distinct_replies(api_replies), list_pages)
    fetches = (replies.groupBy(*RUN, "entity")
               .agg(F.count(F.lit(1)).alias("fetch_calls"),
                    F.count(F.when(F.col("attempt") > 1, 1)).alias("retry_calls"),
                    F.min("requested_at").alias("_r0"), F.max("requested_at").alias("_r1")))
    j = pages.join(fetches, RUN + ["entity"], "left")
    zero = F.lit(0).cast("bigint")
    planned = F.lit(1) + F.ceil(F.col("_n") / F.lit(1000)) + F.col("_n")
    return j.select("account", "entity", "run_date", "run_attempt", planned.cast("bigint").alias("planned"),
                    "page_calls", F.coalesce("fetch_calls", zero).alias("fetch_calls"),
                    F.coalesce("retry_calls", zero).alias("retry_calls"),
                    (F.col("page_calls") + F.coalesce("fetch_calls", zero)).alias("actual"),
                    F.least("_p0", "_r0").alias("first_request"), F.greatest("_p1", "_r1").alias("last_request"))


def extraction_completeness(list_pages: DataFrame, first_day: str = "2024-03-01",
                            last_day: str = "2024-03-31") -> DataFrame:
    """Per account, entity and changed day: whether the day was fetched and fully listed.

    The runs for a day are the non-full-load runs dated the day after.  The
    day grid comes from exploding a date sequence per (account, entity).
    """
    incremental = list_pages.filter(~F.col("full_load"))
    per_run = (incremental.groupBy(*RUN, "entity")
               .agg(F.max(F.col("total_results").isNull()).alias("_refused"),
                    F.max("total_results").alias("_total")))
    occ = page_ids(incremental).groupBy(*RUN, "entity").agg(
        F.count(F.lit(1)).alias("_occ"), F.count_distinct("id").alias("_ids"))
    per_run = per_run.join(occ, RUN + ["entity"], "left")
    per_day = (per_run.groupBy("account", "entity", F.date_sub("run_date", 1).alias("day"))
               .agg(F.count(F.lit(1)).cast("int").alias("runs"),
                    F.count(F.when(~F.col("_refused"), 1)).cast("int").alias("succeeded"),
                    F.max(F.when(~F.col("_refused"), F.struct("run_attempt", "_total", "_ids", "_occ")))
                    .alias("_latest")))
    grid = (list_pages.select("account", "entity").distinct()
            .select("account", "entity",
                    F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day")))
    j = grid.join(per_day, ["account", "entity", "day"], "left")
    zero = F.lit(0).cast("bigint")
    listed = F.coalesce(F.col("_latest._ids"), zero)
    total = F.col("_latest._total")
    status = (F.when(F.col("runs").isNull(), "missed").when(F.col("succeeded") == 0, "refused")
              .when(listed < total, "short").otherwise("complete"))
    return j.select("account", "entity", "day", F.coalesce("runs", F.lit(0)).alias("runs"),
                    F.coalesce("succeeded", F.lit(0)).alias("succeeded"), total.alias("total_results"),
                    listed.alias("listed"),
                    (F.coalesce(F.col("_latest._occ"), zero) - listed).alias("repeated_ids"),
                    status.alias("status"))


def request_rate_audit(api_replies: DataFrame, limit: int = 10, window_s: int = 5) -> DataFrame:
    """Busiest ``window_s``-second window of requests per account and day, against ``limit``.

    Every window ``[t, t + window_s)`` starting at a request lies within the
    request's own ``window_s`` bucket and the next one, so each request is
    placed in its bucket and, as look-ahead, in the previous bucket.  Windows
    are then counted inside (account, day, bucket) groups, whose size is
    bounded by the request rate itself rather than by an account's volume.
    """
    r = (distinct_replies(api_replies.select("reply_id", "account", "requested_at", "attempt", "status_code"))
         .withColumn("day", F.to_date("requested_at")))
    span = window_s * 1_000_000
    t = micros("requested_at")
    bucket = F.floor(t / F.lit(span))
    placed = r.select("account", "day", t.alias("_t"), "attempt", "status_code",
                      F.explode(F.array(F.struct(bucket.alias("b"), F.lit(True).alias("own")),
                                        F.struct((bucket - 1).alias("b"), F.lit(False).alias("own")))).alias("_p"))
    w = Window.partitionBy("account", "day", "_p.b").orderBy("_t").rangeBetween(0, span - 1)
    own = F.col("_p.own")
    return (placed.withColumn("_n", F.count(F.lit(1)).over(w))
            .groupBy("account", "day")
            .agg(F.count(F.when(own, 1)).alias("requests"), F.max(F.when(own, F.col("_n"))).alias("peak"),
                 F.count(F.when(own & (F.col("attempt") > 1), 1)).alias("retries"),
                 F.count(F.when(own & (F.col("status_code") == 429), 1)).alias("throttled"))
            .select("account", "day", "requests", "peak", (F.col("peak") > limit).alias("over_limit"),
                    "retries", "throttled"))


REQUEST_RATE_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT ON (reply_id) * FROM api_replies),
d AS (SELECT account, CAST(requested_at AS DATE) AS day, requested_at AS t, attempt, status_code FROM r)
SELECT a.account, a.day, count(*) AS requests,
       (SELECT max(c) FROM (SELECT (SELECT count(*) FROM d y WHERE y.account = x.account AND y.day = x.day
                                     AND y.t >= x.t AND y.t < x.t + INTERVAL 5 SECOND) AS c
                            FROM d x WHERE x.account = a.account AND x.day = a.day)) AS peak,
       (SELECT max(c) FROM (SELECT (SELECT count(*) FROM d y WHERE y.account = x.account AND y.day = x.day
                                     AND y.t >= x.t AND y.t < x.t + INTERVAL 5 SECOND) AS c
                            FROM d x WHERE x.account = a.account AND x.day = a.day)) > 10 AS over_limit,
       count(*) FILTER (WHERE attempt > 1) AS retries, count(*) FILTER (WHERE status_code = 429) AS throttled
FROM d a GROUP BY a.account, a.day
"""


def error_reply_quarantine(api_replies: DataFrame) -> DataFrame:
    """One classified row per failed reply, kept apart from record data.

    kind is 'connection' (no status), 'unparseable' (200 with a body that is
    not a JSON object) or 'http'; the error code and title come from the
    error body when it is JSON.
    """
    r = with_record_id(distinct_replies(api_replies)).filter(~is_success())
    kind = (F.when(F.col("status_code").isNull(), "connection")
            .when(F.col("status_code") == 200, "unparseable").otherwise("http"))
    v = F.try_parse_json(F.col("body"))
    code = F.try_variant_get(v, "$['o:errordetails'][0].errorCode", "string")
    title = F.try_variant_get(v, "$.title", "string")
    return r.select("reply_id", "account", "entity", "id", "attempt", F.col("status_code").alias("status"),
                    kind.alias("kind"), code.alias("error_code"), title.alias("title"), "body")


def key_count(body: Column, name: str) -> Column:
    """How many top-level keys of a JSON object equal ``name`` ignoring case."""
    keys = F.json_object_keys(body)
    return F.coalesce(F.size(F.filter(keys, lambda k: F.lower(k) == F.lit(name.lower()))), F.lit(0))


def record_versions(api_replies: DataFrame, rule: str = "strict") -> DataFrame:
    """Successful replies with the record's ``rid``, ``lastmodified`` (UTC) and its text.

    Keys match in any case.  ``rule`` says which replies count:

    * ``strict``: id and a parseable lastModifiedDate present, and no two keys
      of the body equal ignoring case;
    * ``versioned``: id and lastModifiedDate each given exactly once;
    * ``dated``: lastModifiedDate given exactly once and parseable.
    """
    r = distinct_replies(api_replies.filter(is_success()))
    body = F.col("body")
    obj = parse_object(body)
    text = member(obj, "lastModifiedDate")
    instant = F.try_to_timestamp(text)
    lastmod = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH_NTZ))
    v = (r.withColumn("rid", member(obj, "id")).withColumn("lastmodified_text", text)
         .withColumn("lastmodified", lastmod))
    if rule == "strict":
        keep = ~has_duplicate_keys(body) & F.col("rid").isNotNull() & F.col("lastmodified").isNotNull()
    elif rule == "versioned":
        keep = ((key_count(body, "id") == 1) & (key_count(body, "lastModifiedDate") == 1)
                & F.col("rid").isNotNull() & F.col("lastmodified_text").isNotNull())
    elif rule == "dated":
        keep = (key_count(body, "lastModifiedDate") == 1) & F.col("lastmodified").isNotNull()
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return v.filter(keep)


def entity_latest_version(api_replies: DataFrame) -> DataFrame:
    """Latest fetched version of every record by last-modified date.

    Ties go to the latest delivery, then the greatest reply id.  The choice is
    an aggregation per record, so a much-fetched record costs one partial row
    per input partition.
    """
    v = record_versions(api_replies)
    return (v.groupBy("account", "entity", F.col("rid").alias("id"))
            .agg(F.max(F.struct("lastmodified", "delivered_at", "reply_id")).alias("_l"),
                 F.count_distinct("lastmodified").alias("versions"), F.count(F.lit(1)).alias("fetches"))
            .select("account", "entity", "id", F.col("_l.lastmodified").alias("lastmodified"),
                    F.col("_l.reply_id").alias("reply_id"), "versions", "fetches"))


def overlap_refetch_report(api_replies: DataFrame) -> DataFrame:
    """How often the same version of a record was fetched again, per account and entity."""
    v = record_versions(api_replies, "versioned")
    return (v.groupBy("account", "entity")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_distinct("rid", "lastmodified_text").alias("versions"),
                 F.count_distinct("rid").alias("records"))
            .withColumn("refetches", F.col("fetches") - F.col("versions"))
            .withColumn("refetch_share", F.col("refetches") / F.col("fetches")))


def modified_window_filter(api_replies: DataFrame, run_date: str | dt.date = "2024-03-15",
                           full_load: bool = False) -> DataFrame:
    """Replies whose record changed in the half-open day before ``run_date`` (all on a full load)."""
    v = record_versions(api_replies, "dated")
    if not full_load:
        hi = F.to_date(F.lit(str(run_date))).cast("timestamp_ntz")
        lo = F.date_sub(F.to_date(F.lit(str(run_date))), 1).cast("timestamp_ntz")
        v = v.filter((F.col("lastmodified") >= lo) & (F.col("lastmodified") < hi))
    return v.select("reply_id", "account", "entity", "url", "lastmodified")


def modified_since_filter(api_replies: DataFrame, run_date: str | dt.date = "2024-03-15",
                          days: int = 5) -> DataFrame:
    """Replies whose record changed strictly after midnight ``days`` days before ``run_date``."""
    if days not in (1, 2, 5):
        raise ValueError("days must be 1, 2 or 5")
    lo = F.date_sub(F.to_date(F.lit(str(run_date))), days).cast("timestamp_ntz")
    return (record_versions(api_replies, "dated").filter(F.col("lastmodified") > lo)
            .select("reply_id", "account", "entity", "url", "lastmodified"))
