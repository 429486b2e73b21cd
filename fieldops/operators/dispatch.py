"""Dispatch: technician recommendation and least-loaded auto-assignment.

Recommendation scores every TECH user for every request on distance (from the technician's
last known job location), workload (open jobs) and skill (recent finished jobs mentioning the
request's keywords), each normalised by the request's maximum over all technicians.

One profile row is built per technician (open count, location, and which of at most 20 history
jobs mention each asked keyword). No text is searched again for a candidate.
Request x technician candidates are the specified output; they are produced on a grid of
technician blocks and request salts, so each task pairs a bounded number of rows. Candidates are
compared twice: once for each request's maxima, of which a cell sends on one row per request, and
once more to score them. That costs arithmetic, but no candidate is ever shuffled by request. For
recommendations a cell sends on only the candidates that can be among a request's best.

Auto-assignment replaces the one-job-at-a-time greedy loop by its closed form: technician
loads fill up like water levels, the k-th job takes the k-th free slot ordered by
(level, technician id), and both orders are numbered with a distributed global rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from fieldops.functions.exprs import half_up_div, haversine_km, is_done, jround, tenths_text
from fieldops.functions.ranking import global_rank
from fieldops.operators.dashboard import open_counts, technicians

# Words ignored when extracting request keywords.
STOP_WORDS = ["and", "aux", "avec", "chez", "dans", "des", "les", "par", "pour", "sur", "the", "une"]
MIN_KEYWORD_LENGTH = 3
HISTORY_SIZE = 20
ALTERNATIVES = 3

# Score weights: distance with/without a request location, skill with/without keywords.
DISTANCE_WEIGHT_LOCATED, DISTANCE_WEIGHT_UNLOCATED = 0.4, 0.25
SKILL_WEIGHT_TOKENS, SKILL_WEIGHT_NO_TOKENS = 0.25, 0.2
NEUTRAL_SCORE = 0.5
ALL_AT_ORIGIN_DISTANCE_SCORE = 0.6


def job_text(title: str | Column = "title", description: str | Column = "description") -> Column:
    """Lower-cased ``title + ' ' + description`` with a null part taken as empty."""
    t = F.col(title) if isinstance(title, str) else title
    d = F.col(description) if isinstance(description, str) else description
    return F.lower(F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(d, F.lit(""))))


def keywords_of(text: Column) -> Column:
    """Pieces of text between runs outside a-z0-9, at least 3 long, minus stop words."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    pieces = F.split(text, "[^a-z0-9]+")
    return F.filter(pieces, lambda w: (F.length(w) >= MIN_KEYWORD_LENGTH) & ~F.array_contains(stop, w))


def request_keywords(requests: DataFrame) -> DataFrame:
    """Keywords of each request in text order, repeats kept."""
    return requests.select("request_id", keywords_of(job_text()).alias("keywords"))


def last_known_location(jobs: DataFrame) -> DataFrame:
    """Coordinates of each technician's most recently updated located job (ties: higher id)."""
    located = jobs.where(
        F.col("technician_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    # Time and id as one number, a missing one lowest: a key of fixed width is aggregated by hashing,
    # where a struct would have every task sort its jobs. All columns come from the same job.
    micros = F.coalesce(F.unix_micros("updated_at"), F.lit(-(10**17)))
    key = micros.cast("decimal(18,0)") * F.lit(Decimal(2 * 10**19)) \
        + F.coalesce("id", F.lit(-(2**63))).cast("decimal(19,0)")
    return located.withColumn("_key", key).groupBy("technician_id").agg(
        F.max_by("id", "_key").alias("intervention_id"),
        *[F.max_by(c, "_key").alias(c) for c in ("latitude", "longitude", "updated_at")])


def recent_history(jobs: DataFrame, size: int = HISTORY_SIZE) -> DataFrame:
    """Each technician's ``size`` most recently updated finished jobs (ties: higher id).

    ``row_number() <= size`` is planned as a group limit applied before the shuffle, so a
    technician with a large share of the jobs sends at most ``size`` rows per task.
    """
    order = Window.partitionBy("technician_id").orderBy(F.col("updated_at").desc(), F.col("id").desc())
    return (
        jobs.where(F.col("technician_id").isNotNull() & is_done())
        .select("technician_id", "id", "title", "description", "updated_at")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= size)
        .select("technician_id", "rank", F.col("id").alias("intervention_id"), "title", "description", "updated_at")
    )


def open_jobs_per_technician(jobs: DataFrame) -> DataFrame:
    """Open (SCHEDULED or IN_PROGRESS) jobs per assigned technician id."""
    return jobs.where(F.col("status").isin("SCHEDULED", "IN_PROGRESS") & F.col("technician_id").isNotNull()) \
        .groupBy("technician_id").agg(F.count(F.lit(1)).alias("open_count"))


def keyword_marks(history: DataFrame, asked: DataFrame) -> DataFrame:
    """(technician_id, marked, marks): the asked keywords in a technician's history, each with its jobs.

    ``marked`` holds hashes of keywords, ``marks`` a number for each whose bits stand for the jobs that
    mention it. A keyword has only letters and digits, so it lies within one word of a text. Each distinct
    word is cut into all pieces that are as long as some keyword, and these meet the keywords in a join.
    """
    words = history.select("technician_id", "rank", F.explode(F.array_distinct(F.split(job_text(), "[^a-z0-9]+"))).alias("word"))
    keywords = asked.select(F.explode("keywords").alias("keyword")).distinct()
    lengths = [r[0] for r in keywords.select(F.length("keyword")).distinct().collect()]  # at most one for each length of text
    pieces = words.select("word").distinct().select("word", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("length")) \
        .where(F.length("word") >= F.col("length")).select("word", F.explode(F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.length("word") - F.col("length") + 1),
            lambda at: F.substring(F.col("word"), at, F.col("length"))))).alias("keyword"))
    within = pieces.join(keywords, "keyword")
    marks = words.join(within, "word").groupBy("technician_id", "keyword").agg(
        F.bit_or(F.expr("shiftleft(1L, rank - 1)")).alias("jobs"))
    both = marks.groupBy("technician_id").agg(F.collect_list(F.struct(F.xxhash64("keyword").alias("keyword"), "jobs")).alias("both"))
    return both.select("technician_id", F.col("both.keyword").alias("marked"), F.col("both.jobs").alias("marks"))


def technician_profiles(users: DataFrame, jobs: DataFrame, asked: DataFrame, load: DataFrame | None = None) -> DataFrame:
    """One row per TECH user: name, open jobs, last location and the jobs that mention keywords of ``asked``.

    ``load`` (technician_id, open_count) defaults to the live open counts.
    """
    roster = technicians(users).select(F.col("id").alias("technician_id"), "full_name")
    if load is None:
        load = open_jobs_per_technician(jobs)
    loc = last_known_location(jobs).select(
        "technician_id", F.col("latitude").cast("double").alias("tech_lat"),
        F.col("longitude").cast("double").alias("tech_lon"),
    )
    none = F.array().cast("array<bigint>")
    return (
        roster.join(load.select("technician_id", "open_count"), "technician_id", "left")
        .join(loc, "technician_id", "left")
        .join(keyword_marks(recent_history(jobs), asked), "technician_id", "left")
        .select(
            "technician_id", "full_name",
            F.coalesce("open_count", F.lit(0)).cast("long").alias("open_count"),
            "tech_lat", "tech_lon", F.coalesce("marked", none).alias("marked"), F.coalesce("marks", none).alias("marks"),
        )
    )


# Each cell of the request x technician grid pairs at most about this many requests with this many
# technicians. A technician's row is the larger one, so it is copied to fewer cells.
REQUESTS_PER_CELL = 4_000
PROFILES_PER_CELL = 250
MOST_TASKS = 5_000


def in_cells(requests: DataFrame, profiles: DataFrame, profile_count: int | None = None,
             request_count: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``_cell``, in which each request meets each technician once.

    Technicians are hashed into B blocks and requests into S salts; each request is copied to the B
    blocks and each profile to the S salts. The number of tasks follows the number of cells: by the few
    bytes that come in, far too many pairs would be left to one task.
    """
    n_profiles = profiles.count() if profile_count is None else profile_count
    blocks = max(1, -(-n_profiles // PROFILES_PER_CELL))
    n_requests = requests.count() if request_count is None else request_count
    salts = max(1, -(-n_requests // REQUESTS_PER_CELL))
    tasks = min(blocks * salts, MOST_TASKS)
    block, salt = (F.pmod(F.xxhash64(c), F.lit(n)) for c, n in (("technician_id", blocks), ("request_id", salts)))
    all_blocks, all_salts = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (blocks, salts))
    placed = tuple(side.withColumn("_cell", F.col("_other") * n + own).drop("_other") for side, n, own in (
        (requests.withColumn("_other", all_blocks), salts, salt),
        (profiles.withColumn("_other", all_salts), 1, block * salts)))
    return placed if tasks == 1 else tuple(side.repartition(tasks, "_cell") for side in placed)


def pair_with_technicians(requests: DataFrame, profiles: DataFrame, profile_count: int | None = None,
                          request_count: int | None = None) -> DataFrame:
    """All (request, technician) candidates, the product the recommender is defined on."""
    req, prof = in_cells(requests, profiles, profile_count, request_count)
    return req.join(prof, "_cell").drop("_cell")


# So many candidates of a cell are compared at once, for arrays that fit the processor's cache.
PAIRS_AT_ONCE = 20_000


def in_each_cell(requests: DataFrame, profiles: DataFrame, profile_count: int, request_count: int,
                 compare: Callable[[pa.Table, pa.Table], dict[str, pa.Array]], schema: StructType) -> DataFrame:
    """What ``compare`` makes of the requests and technicians of each cell; a cell without either gives no rows."""
    target = to_arrow_schema(schema)

    def rows(asked: pa.Table, roster: pa.Table) -> pa.Table:
        if not asked.num_rows or not roster.num_rows:
            return target.empty_table()
        return pa.table(compare(asked.combine_chunks(), roster.combine_chunks())).select(target.names).cast(target)

    req, prof = in_cells(requests, profiles, profile_count, request_count)
    return req.groupBy("_cell").cogroup(prof.groupBy("_cell")).applyInArrow(rows, schema)


def matching_jobs(asked: pa.Table, profiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some requests at a time, by row, and how many jobs of each technician mention any keyword of each."""
    def lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
        column = table[name].combine_chunks()
        return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())

    (wanted, n_wanted), (marked, n_marked), (marks, _) = lists(asked, "wanted"), lists(profiles, "marked"), lists(profiles, "marks")
    known, row = np.unique(wanted, return_inverse=True)
    jobs = np.zeros((known.size, profiles.num_rows), "i4")  # of each keyword and technician, a bit for each job
    if known.size:
        at = np.minimum(np.searchsorted(known, marked), known.size - 1)
        found = known[at] == marked
        jobs[at[found], np.repeat(np.arange(profiles.num_rows), n_marked)[found]] = marks[found]
    starts, most_first = np.cumsum(n_wanted) - n_wanted, np.argsort(-n_wanted, kind="stable")
    step = max(1, PAIRS_AT_ONCE // profiles.num_rows)
    for first in range(0, asked.num_rows, step):
        some = most_first[first:first + step]
        either = np.zeros((some.size, profiles.num_rows), "i4")
        for k in range(n_wanted[some[0]]):
            with_more = some[:np.count_nonzero(n_wanted[some] > k)]
            either[:with_more.size] |= jobs[row[starts[with_more] + k]]
        yield some, np.bitwise_count(either)


def _haversines(asked: pa.Table, profiles: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """For some requests, the haversine of the angle to each technician; NaN without both locations."""
    lat1, lon1 = (asked[c].cast("double").to_numpy()[:, None] for c in ("req_lat", "req_lon"))
    lat2, lon2 = (profiles[c].to_numpy() for c in ("tech_lat", "tech_lon"))
    missing = asked["has_location"].to_numpy()[:, None] == 0, profiles["tech_lat"].is_null().to_numpy() | profiles["tech_lon"].is_null().to_numpy()
    cos1, cos2 = np.cos(np.radians(lat1)), np.cos(np.radians(lat2))

    def found(some: np.ndarray) -> np.ndarray:
        s_lat, s_lon = np.sin(np.radians(lat2 - lat1[some]) / 2), np.sin(np.radians(lon2 - lon1[some]) / 2)
        a = s_lat * s_lat + cos1[some] * cos2 * s_lon * s_lon
        a[~(a <= 1)] = 0  # coordinates that are no numbers
        a[missing[0][some, 0]] = np.nan
        a[:, missing[1]] = np.nan
        return a

    return found


def _km(a: np.ndarray) -> np.ndarray:
    """The distance of ``haversine_km``, from the haversine of the angle."""
    return np.floor(2 * 6371.0 * np.arctan2(np.sqrt(a), np.sqrt(1.0 - a)) * 100.0 + 0.5) / 100.0


def _maxima(asked: pa.Table, profiles: pa.Table) -> dict[str, pa.Array]:
    """Each request's most open jobs, km and matching jobs among the technicians of a cell."""
    angles, n = _haversines(asked, profiles), asked.num_rows
    far, most = np.empty(n), np.empty(n, "i8")
    for some, matches in matching_jobs(asked, profiles):
        far[some], most[some] = np.fmax.reduce(angles(some), axis=1), matches.max(axis=1)
    km = _km(far)
    return {"request_id": asked["request_id"], "max_open": pa.array(np.full(n, pc.max(profiles["open_count"]).as_py())),
            "max_km": pa.array(km, mask=~(km > 0)), "max_matches": pa.array(most)}


def _scores(best: int | None) -> Callable[[pa.Table, pa.Table], dict[str, pa.Array]]:
    """Scores of the candidates of a cell: of all, or of each request's ``best`` by score, then technician."""
    def scored(asked: pa.Table, profiles: pa.Table) -> dict[str, pa.Array]:
        profiles = profiles.take(pc.sort_indices(profiles, [("technician_id", "ascending")], null_placement="at_start"))
        n, angles, opened = profiles.num_rows, _haversines(asked, profiles), profiles["open_count"].to_numpy()
        located, tokens, max_open, max_km, max_matches = (
            asked[c].to_numpy()[:, None] for c in ("has_location", "has_tokens", "max_open", "max_km", "max_matches"))
        by_distance = np.where(located, DISTANCE_WEIGHT_LOCATED, DISTANCE_WEIGHT_UNLOCATED)
        by_skill = np.where(tokens, SKILL_WEIGHT_TOKENS, SKILL_WEIGHT_NO_TOKENS)
        by_load = 1.0 - by_distance - by_skill
        parts = []
        for some, matches in matching_jobs(asked, profiles):
            km = _km(angles(some))
            load = 1.0 - np.minimum(1.0, opened / np.maximum(max_open[some], 1))
            near = np.where(np.isnan(max_km[some]), ALL_AT_ORIGIN_DISTANCE_SCORE, 1.0 - np.minimum(1.0, km / max_km[some]))
            near[np.isnan(km)] = NEUTRAL_SCORE
            skill = np.where(tokens[some] & (max_matches[some] > 0), np.minimum(1.0, matches / np.maximum(max_matches[some], 1)), NEUTRAL_SCORE)
            overall = np.floor((near * by_distance[some] + load * by_load[some] + skill * by_skill[some]) * 1000.0 + 0.5)
            if best is None or best >= n:
                of = np.broadcast_to(np.arange(n), matches.shape)
            else:
                of = np.argpartition(np.arange(n) - overall * n, best - 1, axis=1)[:, :best]
                overall, load, near, skill, km, matches = (np.take_along_axis(x, of, 1) for x in (overall, load, near, skill, km, matches))
            parts.append((np.repeat(some, of.shape[1]), of.ravel(), overall.ravel() / 1000.0,
                          *(np.floor(x.ravel() * 1000.0 + 0.5) / 1000.0 for x in (load, near, skill)), km.ravel(), matches.ravel()))
        row, of, overall, load, near, skill, km, matches = map(np.concatenate, zip(*parts))
        return {c: asked[c].take(pa.array(row)) for c in ("request_id", "has_location", "has_tokens")} | {
            c: profiles[c].take(pa.array(of)) for c in ("technician_id", "full_name", "open_count")} | {
            "overall_score": pa.array(overall), "workload_score": pa.array(load), "distance_score": pa.array(near), "skill_score": pa.array(skill),
            "distance_km": pa.array(km, from_pandas=True), "skill_matches": pa.array(matches)}

    return scored


def candidate_pairs(requests: DataFrame, users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every request paired with every TECH user and their open-job count."""
    prof = technicians(users).select(F.col("id").alias("technician_id"), "full_name", "email") \
        .join(open_jobs_per_technician(jobs), "technician_id", "left")
    return pair_with_technicians(requests.select("request_id"), prof, technicians(users).count()).select(
        "request_id", "technician_id", "full_name", "email",
        F.coalesce("open_count", F.lit(0)).cast("long").alias("open_count"),
    )


def _request_features(requests: DataFrame) -> DataFrame:
    kw = keywords_of(job_text())
    return requests.select(
        "request_id",
        F.col("latitude").alias("req_lat"),
        F.col("longitude").alias("req_lon"),
        F.array_distinct(kw).alias("keywords"),
    ).withColumn("has_location", F.col("req_lat").isNotNull() & F.col("req_lon").isNotNull()) \
        .withColumn("has_tokens", F.size("keywords") > 0)


def _with_wanted(asked: DataFrame, *more: str) -> DataFrame:
    """The columns of ``_request_features`` that are compared in a cell, with hashes of the keywords."""
    return asked.select("request_id", "req_lat", "req_lon", "has_location", "has_tokens", *more,
                        F.transform("keywords", lambda k: F.xxhash64(k)).alias("wanted"))


def candidate_distances(requests: DataFrame, users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Great-circle km from each request to each TECH user's last known location."""
    loc = last_known_location(jobs).select(
        "technician_id", F.col("latitude").cast("double").alias("tech_lat"),
        F.col("longitude").cast("double").alias("tech_lon"),
    )
    prof = technicians(users).select(F.col("id").alias("technician_id")).join(loc, "technician_id", "left")
    pairs = pair_with_technicians(requests.select("request_id", "latitude", "longitude"), prof,
                                  technicians(users).count())
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("tech_lat"), F.col("tech_lon"))
    return pairs.select("request_id", "technician_id", km.alias("distance_km"))


def _all_matches(asked: pa.Table, profiles: pa.Table) -> dict[str, pa.Array]:
    """The number of matching jobs of each candidate of a cell."""
    rows, matches = zip(*matching_jobs(asked, profiles))
    n = profiles.num_rows
    return {"request_id": asked["request_id"].take(pa.array(np.repeat(np.concatenate(rows), n))),
            "technician_id": profiles["technician_id"].take(pa.array(np.tile(np.arange(n), asked.num_rows))),
            "skill_matches": pa.array(np.concatenate(matches).ravel())}


def skill_matches(requests: DataFrame, users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per request and TECH user, how many of the technician's recent finished jobs match."""
    asked = _request_features(requests)
    profiles = technician_profiles(users, jobs, asked).select("technician_id", "marked", "marks")
    schema = StructType([asked.schema["request_id"], profiles.schema["technician_id"], StructField("skill_matches", LongType())])
    return in_each_cell(_with_wanted(asked).select("request_id", "wanted"), profiles, technicians(users).count(), requests.count(),
                        _all_matches, schema)


def score_candidates(requests: DataFrame, users: DataFrame, jobs: DataFrame,
                     load: DataFrame | None = None, best: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """Workload, distance and skill scores normalised by the request's maxima, and overall.

    Returns all columns, or only ``columns``: there are many candidates, and each column of each takes time.
    With ``best``, candidates that can't be among the ``best`` of their request are left out once
    they are scored: each cell of the grid returns its own best, by overall score, then technician.
    """
    asked = _request_features(requests)
    profiles = technician_profiles(users, jobs, asked, load)
    counts = technicians(users).count(), requests.count()
    request_id = asked.schema["request_id"]
    number, score = (lambda name: StructField(name, LongType())), (lambda name: StructField(name, DoubleType()))
    maxima = in_each_cell(_with_wanted(asked), profiles, *counts, _maxima, StructType(
        [request_id, number("max_open"), score("max_km"), number("max_matches")]))
    maxima = maxima.groupBy(F.col("request_id").alias("_request")).agg(*[F.max(c).alias(c) for c in ("max_open", "max_km", "max_matches")])
    normalised = asked.join(maxima, F.col("request_id").eqNullSafe(F.col("_request"))).drop("_request")
    schema = StructType(
        [request_id, profiles.schema["technician_id"], profiles.schema["full_name"], asked.schema["has_location"], asked.schema["has_tokens"],
         *map(score, ("overall_score", "workload_score", "distance_score", "skill_score", "distance_km")),
         number("open_count"), number("skill_matches")])
    return in_each_cell(_with_wanted(normalised, "max_open", "max_km", "max_matches"), profiles, *counts, _scores(best),
                        StructType([schema[c] for c in columns or schema.names]))


def recommend_technicians(requests: DataFrame, users: DataFrame, jobs: DataFrame,
                          load: DataFrame | None = None, alternatives: int = ALTERNATIVES) -> DataFrame:
    """Best technician plus ``alternatives`` more per request, by rounded score then id.

    Each cell of the grid sends on at most ``alternatives`` + 1 of a request's candidates to be ranked.
    """
    scored = score_candidates(requests, users, jobs, load, best=alternatives + 1)
    order = Window.partitionBy("request_id").orderBy(F.col("overall_score").desc(), F.col("technician_id").asc())
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= alternatives + 1)
        .select("request_id", "rank", "technician_id", "overall_score", "workload_score", "distance_score",
                "skill_score", "distance_km", "open_count", "skill_matches", "full_name", "has_location",
                "has_tokens")
    )


def recommendation_report(recommendations: DataFrame) -> DataFrame:
    """Bands for every returned candidate and a French rationale for the winner."""
    pct = F.floor(F.col("overall_score") * F.lit(100.0) + F.lit(0.5))
    score_band = F.when(pct >= 75, "good").when(pct >= 45, "fair").otherwise("poor")
    load_band = F.when(F.col("open_count") <= 1, "faible").when(F.col("open_count") <= 3, "modérée") \
        .otherwise("élevée")
    skill_band = F.when(F.col("skill_matches") >= 5, "élevée").when(F.col("skill_matches") >= 2, "moyenne") \
        .otherwise("à confirmer")
    # Scores carry 3 decimals and distances 2, so their tenths are computed exactly.
    score_tenths = F.round(F.col("overall_score") * F.lit(1000.0)).cast("long")
    km_tenths = half_up_div(F.round(F.col("distance_km") * F.lit(100.0)).cast("long"), F.lit(10))
    base = F.concat(
        F.lit("Technicien recommandé: "), F.coalesce("full_name", F.lit("")), F.lit(". Score global "),
        tenths_text(score_tenths), F.lit("%. Charge actuelle: "),
        F.col("open_count").cast("string"), F.lit(" intervention(s) ouverte(s)."),
    )
    distance = F.when(
        F.col("has_location") & F.col("distance_km").isNotNull(),
        F.concat(F.lit(" Distance estimée: "), tenths_text(km_tenths), F.lit(" km.")),
    ).otherwise(F.lit(""))
    history = F.when(
        F.col("has_tokens"),
        F.concat(F.lit(" Historique similaire: "), F.col("skill_matches").cast("string"),
                 F.lit(" intervention(s) correspondante(s).")),
    ).otherwise(F.lit(""))
    rationale = F.when(F.col("rank") == 1, F.concat(base, distance, history))
    return recommendations.select(
        "request_id", "rank", score_band.alias("score_band"), load_band.alias("load_band"),
        skill_band.alias("skill_band"), rationale.alias("rationale"),
    )


# -- least-loaded assignment ------------------------------------------------------------------

LEVELS_PER_RUN = 10_000


def water_level(loads: DataFrame, jobs_to_assign: int) -> int | None:
    """The highest load level a greedy least-loaded loop reaches when assigning ``jobs_to_assign``.

    With C technicians at or below load d and S their summed load, the first step of the load
    histogram able to absorb the jobs gives L = ceil((n + S) / C) - 1. The histogram has one
    row per distinct load, at most about sqrt(2 * total open jobs) rows, so its running sums
    are cheap even in one partition. Returns None when there is no technician.
    """
    n = int(jobs_to_assign)
    hist = loads.groupBy("open_count").agg(F.count(F.lit(1)).alias("_c"), F.sum("open_count").alias("_s"))
    upto = Window.orderBy("open_count").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = hist.select(
        "open_count",
        F.sum("_c").over(upto).alias("_cum_c"),
        F.sum("_s").over(upto).alias("_cum_s"),
        F.lead("open_count").over(Window.orderBy("open_count")).alias("_next"),
    )
    feasible = steps.where(F.col("_next").isNull() | (F.col("_cum_c") * F.col("_next") - F.col("_cum_s") >= n))
    first = feasible.orderBy("open_count").select("_cum_c", "_cum_s").first()
    if first is None:
        return None
    c, s = int(first["_cum_c"]), int(first["_cum_s"])
    return -(-(n + s) // c) - 1


def assignment_slots(loads: DataFrame, jobs_to_assign: int) -> DataFrame:
    """Free slots (technician_id, level) that a greedy least-loaded loop would fill.

    A technician at load ``o`` offers slots at levels o, o+1, ...; the loop always takes the
    lowest (level, technician_id). Only levels up to the final water level are generated, so
    there are fewer than ``jobs_to_assign`` + (number of technicians) slots. Levels are made in
    runs, so that few technicians with many jobs to take don't need one long array each.
    """
    top = water_level(loads, jobs_to_assign)
    if top is None:
        return loads.select("technician_id", F.lit(None).cast("long").alias("level")).limit(0)
    last = F.lit(top).cast("long")
    runs = loads.where(F.col("open_count") <= last).select(
        "technician_id", "open_count",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((last - F.col("open_count")) / LEVELS_PER_RUN))).alias("_run"))
    start = F.col("open_count") + F.col("_run") * LEVELS_PER_RUN
    return runs.select("technician_id", F.explode(
        F.sequence(start, F.least(start + (LEVELS_PER_RUN - 1), last))).alias("level"))


def require_roster(users: DataFrame, jobs_to_assign: int) -> None:
    """Fail when there are jobs to assign but no technician to take them."""
    if jobs_to_assign and users.where(F.col("role") == "TECH").isEmpty():
        raise ValueError("no technician available for auto-assignment")


def auto_assign(jobs: DataFrame, users: DataFrame) -> DataFrame:
    """Assign every unassigned SCHEDULED job, in id order, to the least-loaded TECH user.

    Fails when there are such jobs but no TECH user.
    """
    batch = jobs.where(F.col("technician_id").isNull() & (F.col("status") == "SCHEDULED")).select("id")
    loads = open_counts(users, jobs)
    n = batch.count()
    require_roster(users, n)
    slots = global_rank(assignment_slots(loads, n), ["level", "technician_id"], "_k")
    ranked = global_rank(batch, ["id"], "_k")
    return ranked.join(slots, "_k").select("id", F.col("technician_id").cast("long").alias("technician_id"))


def least_loaded_technician(loads: DataFrame) -> Column:
    """Scalar: the TECH with the fewest open jobs, then the lowest id (null with no TECH)."""
    return loads.agg(F.min_by("technician_id", F.struct("open_count", "technician_id"))).scalar()


__all__ = [
    "request_keywords", "last_known_location", "recent_history", "candidate_pairs", "candidate_distances",
    "skill_matches", "score_candidates", "recommend_technicians", "recommendation_report", "auto_assign",
    "least_loaded_technician", "assignment_slots", "water_level",
]


# -- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)
_TEXT_SQL = "lower(coalesce(title, '') || ' ' || coalesce(description, ''))"

REQUEST_KEYWORDS_SQL = f"""
SELECT request_id,
       list_filter(regexp_split_to_array({_TEXT_SQL}, '[^a-z0-9]+'),
                   lambda w: length(w) >= 3 AND NOT list_contains([{_STOP_SQL}], w)) AS keywords
FROM recommendation_requests
"""

LAST_KNOWN_LOCATION_SQL = """
SELECT technician_id, id AS intervention_id, latitude, longitude, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY technician_id ORDER BY updated_at DESC, id DESC) AS rn
  FROM interventions WHERE technician_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
) WHERE rn = 1
"""

RECENT_HISTORY_SQL = """
SELECT technician_id, CAST(rn AS INTEGER) AS rank, id AS intervention_id, title, description, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY technician_id ORDER BY updated_at DESC, id DESC) AS rn
  FROM interventions WHERE technician_id IS NOT NULL AND status IN ('COMPLETED', 'VALIDATED')
) WHERE rn <= 20
"""

_FEATURES_SQL = f"""
techs AS (SELECT id AS technician_id, full_name, email FROM users WHERE role = 'TECH'),
opens AS (SELECT technician_id, count(*) AS n FROM interventions
          WHERE status IN ('SCHEDULED', 'IN_PROGRESS') GROUP BY technician_id),
loc AS ({LAST_KNOWN_LOCATION_SQL}),
hist AS (SELECT technician_id, {_TEXT_SQL} AS txt FROM ({RECENT_HISTORY_SQL})),
req AS (SELECT request_id, latitude AS rlat, longitude AS rlon,
               list_distinct(list_filter(regexp_split_to_array({_TEXT_SQL}, '[^a-z0-9]+'),
                   lambda w: length(w) >= 3 AND NOT list_contains([{_STOP_SQL}], w))) AS kw
        FROM recommendation_requests),
pairs AS (
  SELECT r.request_id, t.technician_id, t.full_name, t.email, coalesce(o.n, 0) AS open_count,
         r.rlat, r.rlon, r.kw, CAST(l.latitude AS DOUBLE) AS tlat, CAST(l.longitude AS DOUBLE) AS tlon
  FROM req r CROSS JOIN techs t
  LEFT JOIN opens o ON o.technician_id = t.technician_id
  LEFT JOIN loc l ON l.technician_id = t.technician_id
),
dist AS (
  SELECT *, floor(2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) * 100 + 0.5) / 100 AS km FROM (
    SELECT *, sin(radians(tlat - rlat) / 2) * sin(radians(tlat - rlat) / 2)
              + cos(radians(rlat)) * cos(radians(tlat)) * sin(radians(tlon - rlon) / 2) * sin(radians(tlon - rlon) / 2) AS a
    FROM pairs)
),
matches AS (
  SELECT p.request_id, p.technician_id,
         count(h.txt) FILTER (WHERE len(list_filter(p.kw, lambda k: contains(h.txt, k))) > 0) AS m
  FROM pairs p LEFT JOIN hist h ON h.technician_id = p.technician_id
  GROUP BY p.request_id, p.technician_id
),
feat AS (
  SELECT d.*, m.m AS skill_matches, (d.rlat IS NOT NULL AND d.rlon IS NOT NULL) AS has_loc, len(d.kw) > 0 AS has_tok
  FROM dist d JOIN matches m USING (request_id, technician_id)
),
mx AS (
  SELECT *, max(open_count) OVER w AS max_open, max(km) FILTER (WHERE km > 0) OVER w AS max_km,
         max(skill_matches) OVER w AS max_m
  FROM feat WINDOW w AS (PARTITION BY request_id)
),
sc AS (
  SELECT *,
    CASE WHEN max_open = 0 THEN 1.0 ELSE 1.0 - least(1.0, open_count / max_open) END AS ws,
    CASE WHEN NOT has_loc OR km IS NULL THEN 0.5 WHEN max_km IS NULL THEN 0.6 ELSE 1.0 - least(1.0, km / max_km) END AS ds,
    CASE WHEN NOT has_tok OR max_m = 0 THEN 0.5 ELSE least(1.0, skill_matches / max_m) END AS ss,
    CASE WHEN has_loc THEN 0.4 ELSE 0.25 END AS dw, CASE WHEN has_tok THEN 0.25 ELSE 0.2 END AS sw
  FROM mx
),
scored AS (
  SELECT *, floor((ds * dw + ws * (1.0 - dw - sw) + ss * sw) * 1000 + 0.5) / 1000 AS overall
  FROM sc
)
"""

CANDIDATE_PAIRS_SQL = f"WITH {_FEATURES_SQL} SELECT request_id, technician_id, full_name, email, open_count FROM pairs"

CANDIDATE_DISTANCES_SQL = f"WITH {_FEATURES_SQL} SELECT request_id, technician_id, km AS distance_km FROM dist"

SKILL_MATCHES_SQL = f"WITH {_FEATURES_SQL} SELECT request_id, technician_id, m AS skill_matches FROM matches"

SCORE_CANDIDATES_SQL = f"""WITH {_FEATURES_SQL}
SELECT request_id, technician_id, overall AS overall_score, floor(ws * 1000 + 0.5) / 1000 AS workload_score,
       floor(ds * 1000 + 0.5) / 1000 AS distance_score, floor(ss * 1000 + 0.5) / 1000 AS skill_score
FROM scored
"""

RECOMMEND_TECHNICIANS_SQL = f"""WITH {_FEATURES_SQL}
SELECT request_id, CAST(rk AS INTEGER) AS rank, technician_id, overall AS overall_score,
       floor(ws * 1000 + 0.5) / 1000 AS workload_score, floor(ds * 1000 + 0.5) / 1000 AS distance_score,
       floor(ss * 1000 + 0.5) / 1000 AS skill_score, km AS distance_km, open_count, skill_matches
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY overall DESC, technician_id) AS rk FROM scored)
WHERE rk <= 4
"""
