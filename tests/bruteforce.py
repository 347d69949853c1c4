"""Plain-Python versions of the jobs, written row by row from the stated rules, to check the Spark plans.

They load whole tables into memory, so they are only for the small test folders.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

REQUIRED = ["gender", "name.first", "name.last", "location.street.number", "location.street.name",
            "location.city", "location.state", "location.country", "location.postcode", "email",
            "login.username", "dob.date", "registered.date", "phone", "picture.medium"]
RECORD = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username", "dob",
          "registered_date", "phone", "picture"]
STORED = [f for f in RECORD if f != "dob"]
CONTENT = STORED[1:]
TOPIC = "users_created"
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
UTC = dt.timezone.utc


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def naive(ts):
    if ts is None:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def _no_constants(x):
    raise ValueError(x)


def json_object(text):
    """The parsed object when ``text`` is one strict JSON object, else None."""
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def utf8(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def uuid_ok(s):
    return isinstance(s, str) and UUID.fullmatch(s) is not None


def distinct_by(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(key(r), r)
    return list(seen.values())


# ---------------------------------------------------------------- responses

def classify(r):
    """(reason or None, first profile or None, n_results or None)."""
    if r["error"] is not None or r["body"] is None:
        d = json_object(r["body"])
        res = d.get("results") if d else None
        return "fetch_error", None, (len(res) if isinstance(res, list) else None)
    d = json_object(r["body"])
    if d is None:
        return "invalid_json", None, None
    res = d.get("results")
    if not isinstance(res, list):
        return "no_results", None, None
    if not res:
        return "no_results", None, 0
    first = res[0]
    for p in REQUIRED:
        cur = first
        for k in p.split("."):
            if not isinstance(cur, dict) or k not in cur:
                return "missing:" + p, first, len(res)
            cur = cur[k]
    return None, first, len(res)


def leaf(first, path):
    cur = first
    for k in path.split("."):
        cur = cur[k]
    return cur


def flatten(first):
    def part(p):
        v = leaf(first, "location." + p)
        return "None" if v is None else as_text(v)
    address = f"{part('street.number')} {part('street.name')}, {part('city')}, {part('state')}, {part('country')}"
    return {
        "first_name": as_text(leaf(first, "name.first")), "last_name": as_text(leaf(first, "name.last")),
        "gender": as_text(leaf(first, "gender")), "address": address,
        "post_code": as_text(leaf(first, "location.postcode")), "email": as_text(leaf(first, "email")),
        "username": as_text(leaf(first, "login.username")), "dob": as_text(leaf(first, "dob.date")),
        "registered_date": as_text(leaf(first, "registered.date")), "phone": as_text(leaf(first, "phone")),
        "picture": as_text(leaf(first, "picture.medium")),
    }


def seeded_id(rid):
    h = hashlib.md5(f"user:{rid}".encode()).hexdigest()
    return f"{h[0:8]}-{h[8:12]}-4{h[13:16]}-8{h[17:20]}-{h[20:32]}"


def responses(folder):
    return distinct_by(load(folder, "profile_responses"), lambda r: r["request_id"])


def split_bad_responses(folder):
    return [(r["request_id"], classify(r)[0]) for r in responses(folder)]


def reject_reasons_by_run(folder):
    c = Counter((r["run_id"], classify(r)[0] or "accepted") for r in responses(folder))
    return [(k[0], k[1], v) for k, v in c.items()]


def unwrap_first_result(folder):
    out = []
    for r in responses(folder):
        d = json_object(r["body"])
        res = d.get("results") if d else None
        if isinstance(res, list):
            out.append((r["request_id"], len(res), res[0] if res else None))
        else:
            out.append((r["request_id"], None, None))
    return out


def flatten_profiles(folder):
    out = []
    for r in responses(folder):
        reason, first, _ = classify(r)
        if reason is None:
            f = flatten(first)
            out.append((r["request_id"], *[f[k] for k in RECORD if k != "id"]))
    return out


def profile_batch_load(folder):
    out = []
    for r in responses(folder):
        reason, first, _ = classify(r)
        if reason is None:
            f = flatten(first)
            f["id"] = seeded_id(r["request_id"])
            out.append(tuple(f[k] for k in STORED))
    return out


def _runs(folder):
    return {r["run_id"]: r for r in load(folder, "producer_runs")}


def _in_budget(req, start, secs=180):
    return start <= req < start + dt.timedelta(seconds=secs)


def timed_publish_runs(folder):
    runs = _runs(folder)
    out = []
    for r in responses(folder):
        run = runs.get(r["run_id"])
        if run is None or not _in_budget(r["requested_at"], run["started_at"]):
            continue
        out.append((r["run_id"], r["request_id"], classify(r)[0] or "published"))
    return out


def floor_ms(delta):
    us = delta // dt.timedelta(microseconds=1)
    return us // 1000


def overrun_requests(folder):
    runs = _runs(folder)
    out = []
    for r in responses(folder):
        run = runs.get(r["run_id"])
        if run is None or _in_budget(r["requested_at"], run["started_at"]):
            continue
        out.append((r["run_id"], r["request_id"],
                    floor_ms(r["requested_at"] - (run["started_at"] + dt.timedelta(seconds=180)))))
    return out


def hour_of(ts):
    return naive(ts).replace(minute=0, second=0, microsecond=0)


def fetch_health_by_hour(folder):
    g = defaultdict(list)
    for r in responses(folder):
        g[hour_of(r["requested_at"])].append(r)
    out = []
    for h, rs in g.items():
        el = [r["elapsed_ms"] for r in rs if r["elapsed_ms"] is not None]
        out.append((h, len(rs), sum(1 for r in rs if r["error"] is not None or r["body"] is None),
                    sum(1 for r in rs if r["status_code"] != 200), (sum(el) / len(el)) if el else None,
                    max(el) if el else None))
    return out


def exact_quantile(vals, q):
    s = sorted(vals)
    need = q * len(s)
    for i, v in enumerate(s):
        if i + 1 >= need:
            # smallest v with at least q*n values <= v
            cnt = sum(1 for x in s if x <= v)
            if cnt >= need:
                return v
    return s[-1]


def rank_ok(vals, v, q, tol=0.005):
    n = len(vals)
    if n < 200:
        return v == exact_quantile(vals, q)
    r = sum(1 for x in vals if x <= v)
    return abs(r - q * n) <= tol * n or v == exact_quantile(vals, q)


def fetch_latency_values(folder):
    g = defaultdict(list)
    for r in responses(folder):
        if r["elapsed_ms"] is not None:
            g[naive(r["requested_at"]).date()].append(r["elapsed_ms"])
    return g


def attempts(folder):
    return distinct_by(load(folder, "produce_attempts"), lambda r: r["attempt_id"])


def attempt_outcomes_by_hour(folder):
    c = Counter()
    for a in attempts(folder):
        o = "ok" if a["error"] is None else a["error"].split(":", 1)[0].strip()
        c[(hour_of(a["attempted_at"]), o)] += 1
    return [(k[0], k[1], v) for k, v in c.items()]


def duplicate_landings(folder):
    out = []
    for name, key in (("profile_responses", "request_id"), ("produce_attempts", "attempt_id")):
        g = defaultdict(list)
        for r in load(folder, name):
            g[r[key]].append(tuple(sorted(r.items())))
        for k, rs in g.items():
            if len(rs) > 1:
                out.append((name, k, len(rs), len(set(rs)) == 1))
    return out


# ---------------------------------------------------------------- messages

def messages(folder, topic=TOPIC):
    rows = load(folder, "profile_messages")
    rows = [r for r in rows if topic is None or r["topic"] == topic]
    return distinct_by(rows, lambda r: (r["topic"], r["partition"], r["offset"]))


def decoded(m):
    d = json_object(utf8(m["value"]))
    return d


def key_status(d):
    if d is None or d.get("id") is None:
        return "null_key", None
    t = as_text(d["id"])
    if not uuid_ok(t):
        return "invalid_key", None
    return "valid", t.lower()


def validate_message_keys(folder):
    out = []
    for m in messages(folder):
        st, norm = key_status(decoded(m))
        out.append((m["topic"], m["partition"], m["offset"], st, norm))
    return out


def decode_messages(folder):
    out = []
    for m in messages(folder):
        d = decoded(m)
        out.append((m["topic"], m["partition"], m["offset"], d is not None,
                    *[(as_text(d.get(f)) if d is not None else None) for f in STORED]))
    return out


def valid_messages(folder):
    out = []
    for m in messages(folder):
        d = decoded(m)
        st, norm = key_status(d)
        if st == "valid":
            out.append((m, d, norm))
    return out


def order_key(m):
    return (naive(m["timestamp"]), m["partition"], m["offset"])


def latest_valid(folder):
    best = {}
    for m, d, norm in valid_messages(folder):
        if norm not in best or order_key(m) > order_key(best[norm][0]):
            best[norm] = (m, d)
    return best


def rebuild_user_table(folder):
    return [(k, *[as_text(d.get(f)) for f in CONTENT], naive(m["timestamp"]))
            for k, (m, d) in latest_valid(folder).items()]


def stream_users_to_table(folder):
    table = {u["id"]: (u["id"], *[u[f] for f in CONTENT], naive(u["written_at"])) for u in load(folder, "created_users")}
    for k, (m, d) in latest_valid(folder).items():
        table[k] = (k, *[as_text(d.get(f)) for f in CONTENT], naive(m["timestamp"]))
    return list(table.values())


def resume_users_stream(folder, query="users_to_table"):
    resume = {}
    for c in load(folder, "stream_commits"):
        if c["query_name"] == query:
            k = (c["topic"], c["partition"])
            resume[k] = max(resume.get(k, -1), c["end_offset"])
    best = {}
    for m in messages(folder):
        at = resume.get((m["topic"], m["partition"]))
        if at is not None and m["offset"] < at:
            continue
        d = decoded(m)
        st, norm = key_status(d)
        if st != "valid":
            continue
        if norm not in best or order_key(m) > order_key(best[norm][0]):
            best[norm] = (m, d)
    return [(k, *[as_text(d.get(f)) for f in CONTENT], naive(m["timestamp"])) for k, (m, d) in best.items()]


def read_user_topic(folder):
    return [(r["key"], r["value"], r["topic"], r["partition"], r["offset"], naive(r["timestamp"]),
             r["timestampType"]) for r in messages(folder)]


def dump_topic(folder):
    out = []
    for m in messages(folder):
        t = utf8(m["value"])
        out.append((m["topic"], m["partition"], m["offset"], t, m["value"] is None or t is not None))
    return out


def encode_profiles_rows(folder):
    return {u["id"]: {f: u[f] for f in STORED} for u in load(folder, "created_users")}


def message_id_text(m):
    d = decoded(m)
    return None if d is None or d.get("id") is None else as_text(d["id"])


def arrivals(folder, topic=TOPIC):
    first = {}
    for m in messages(folder, topic):
        t = message_id_text(m)
        if t is None:
            continue
        k = (m["topic"], t.lower())
        if k not in first or order_key(m) < order_key(first[k]):
            first[k] = m
    return first


def delivery_audit(folder):
    arr = arrivals(folder, None)
    out = []
    for a in attempts(folder):
        if a["error"] is not None:
            out.append((a["attempt_id"], a["profile_id"], "failed", None, None))
            continue
        m = arr.get((a["topic"], a["profile_id"].lower()))
        out.append((a["attempt_id"], a["profile_id"], "delivered" if m else "missing",
                    m["partition"] if m else None, m["offset"] if m else None))
    return out


def latencies(folder):
    arr = {k[1]: m for k, m in arrivals(folder).items()}
    req = {r["request_id"]: r for r in responses(folder)}
    out = []
    for a in attempts(folder):
        m = arr.get(a["profile_id"].lower())
        if a["error"] is not None or m is None or a["request_id"] not in req:
            continue
        r = req[a["request_id"]]
        out.append((a["run_id"], naive(r["requested_at"]).date(), floor_ms(m["timestamp"] - r["requested_at"])))
    return out


def delivery_latency_by_run(folder):
    g = defaultdict(list)
    for run, _, lat in latencies(folder):
        g[run].append(lat)
    return [(k, len(v), sum(v) / len(v), max(v)) for k, v in g.items()]


def run_summary(folder):
    runs = _runs(folder)
    ids = {t.lower() for m in messages(folder) if (t := message_id_text(m)) is not None}
    out = []
    for rid, run in runs.items():
        rs = [r for r in responses(folder) if r["run_id"] == rid]
        at = [a for a in attempts(folder) if a["run_id"] == rid]
        out.append((rid, run["state"], len(rs), sum(1 for r in rs if _in_budget(r["requested_at"], run["started_at"])),
                    sum(1 for r in rs if r["error"] is not None or r["body"] is None), len(at),
                    sum(1 for a in at if a["error"] is not None),
                    sum(1 for a in at if a["error"] is None and a["profile_id"].lower() in ids)))
    return out


# ---------------------------------------------------------------- stored users

def users(folder):
    return load(folder, "created_users")


def country(addr):
    if addr is None or ", " not in addr:
        return None
    return addr.rsplit(", ", 1)[1]


def gender_by_country(folder):
    c = Counter((country(u["address"]), u["gender"]) for u in users(folder))
    return [(k[0], k[1], v) for k, v in c.items()]


def email_domain_counts(folder):
    def dom(e):
        if e is None:
            return None
        e = e.strip()
        if "@" not in e:
            return None
        d = e.rsplit("@", 1)[1].lower()
        return d or None
    c = Counter(dom(u["email"]) for u in users(folder))
    return list(c.items())


def registration_cohorts(folder):
    def year(t):
        if t is not None and re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return int(t[:4])
        return None
    return list(Counter(year(u["registered_date"]) for u in users(folder)).items())


def band_of(dob):
    if dob is None:
        return "unknown"
    try:
        b = dt.date.fromisoformat(dob[:10]) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", dob[:10]) else None
    except ValueError:
        b = None
    if b is None:
        return "unknown"
    ref = dt.date(2026, 4, 1)
    age = ref.year - b.year - ((ref.month, ref.day) < (b.month, b.day))
    if age < 0:
        return "unknown"
    if age >= 90:
        return "90+"
    lo = age // 10 * 10
    return f"{lo}-{lo + 9}"


def age_bands(folder):
    return list(Counter(band_of(as_text(d.get("dob"))) for _, (m, d) in latest_valid(folder).items()).items())


def shape(pc):
    if pc is None:
        return "missing"
    if re.fullmatch(r"[0-9]+", pc):
        return "leading_zero" if pc.startswith("0") else "digits"
    if re.fullmatch(r"[A-Za-z0-9]+( [A-Za-z0-9]+)*", pc) and re.search(r"[A-Za-z]", pc):
        return "alnum"
    return "other"


def postcode_shapes(folder):
    g = defaultdict(list)
    for u in users(folder):
        g[(country(u["address"]), shape(u["post_code"]))].append(u["post_code"])
    return [(k[0], k[1], len(v), None if k[1] == "missing" else min(len(x) for x in v)) for k, v in g.items()]


def norm_handle(s):
    if s is None:
        return None
    s = s.strip().lower()
    return s or None


def username_collisions(folder):
    g = defaultdict(set)
    for u in users(folder):
        n = norm_handle(u["username"])
        if n:
            g[n].add(u["id"])
    return [(k, len(v), min(v)) for k, v in g.items() if len(v) >= 2]


def duplicate_persons(folder):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by = defaultdict(list)
    for u in users(folder):
        find(u["id"])
        for attr in ("email", "username"):
            n = norm_handle(u[attr])
            if n:
                by[(attr, n)].append(u["id"])
    for ids in by.values():
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return [(x, min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g]


def table_vs_topic_diff(folder):
    lat = latest_valid(folder)
    stored = {u["id"]: u for u in users(folder)}
    out = []
    for k in set(stored) | set(lat):
        if k not in lat:
            s = "only_table"
        elif k not in stored:
            s = "only_topic"
        else:
            d = lat[k][1]
            s = "same" if all(stored[k][f] == as_text(d.get(f)) for f in CONTENT) else "differs"
        out.append((k, s))
    return out


def changed_fields(folder):
    lat = latest_valid(folder)
    stored = {u["id"]: u for u in users(folder)}
    both = [k for k in stored if k in lat]
    return [(f, len(both), sum(1 for k in both if stored[k][f] != as_text(lat[k][1].get(f)))) for f in CONTENT]


def profile_versions(folder):
    ev = defaultdict(list)
    for u in users(folder):
        ev[u["id"]].append(((naive(u["written_at"]), 0, -1, -1), tuple(u[f] for f in CONTENT)))
    for m, d, norm in valid_messages(folder):
        ev[norm].append(((naive(m["timestamp"]), 1, m["partition"], m["offset"]),
                         tuple(as_text(d.get(f)) for f in CONTENT)))
    out = []
    for k, es in ev.items():
        es.sort(key=lambda e: e[0])
        vers = []
        for o, c in es:
            if not vers or vers[-1][1] != c:
                vers.append((o[0], c))
        for i, (t, c) in enumerate(vers):
            out.append((k, i + 1, t, vers[i + 1][0] if i + 1 < len(vers) else None, *c))
    return out


def profile_changes_per_day(folder):
    state = {u["id"]: tuple(u[f] for f in CONTENT) for u in users(folder)}
    ms = sorted(valid_messages(folder), key=lambda x: order_key(x[0]))
    new, changed = defaultdict(set), defaultdict(set)
    for m, d, norm in ms:
        c = tuple(as_text(d.get(f)) for f in CONTENT)
        day = naive(m["timestamp"]).date()
        if norm not in state:
            new[day].add(norm)
        elif state[norm] != c:
            changed[day].add(norm)
        state[norm] = c
    return [(day, len(new[day]), len(changed[day])) for day in set(new) | set(changed)]


def field_null_rates(folder):
    v = valid_messages(folder)
    return [(f, len(v), sum(1 for _, d, _ in v if d.get(f) is None)) for f in RECORD if f != "id"]


def distinct_users_per_day(folder):
    g = defaultdict(list)
    for m, d, norm in valid_messages(folder):
        g[naive(m["timestamp"]).date()].append(norm)
    return [(k, len(set(v)), len(v)) for k, v in g.items()]


def top_ids_by_messages(folder, k=20):
    c = Counter(norm for _, _, norm in valid_messages(folder))
    ranked = sorted(c.items(), key=lambda x: (-x[1], x[0]))[:k]
    return [(i + 1, idv, n) for i, (idv, n) in enumerate(ranked)]


def id_counts(folder):
    return Counter(norm for _, _, norm in valid_messages(folder))


def message_status_counts(folder):
    return list(Counter(key_status(decoded(m))[0] for m in messages(folder)).items())


def messages_per_minute(folder):
    g = defaultdict(lambda: [0, 0])
    for m in messages(folder):
        w = naive(m["timestamp"]).replace(second=0, microsecond=0)
        g[w][0] += 1
        g[w][1] += key_status(decoded(m))[0] == "valid"
    return [(k, a, b) for k, (a, b) in g.items()]


def stream_dedup_replays(folder):
    out = {}
    for m in messages(folder):
        if m["value"] is None:
            continue
        h = hashlib.md5(bytes(m["value"])).hexdigest()
        out[h] = message_id_text(m)
    return out


def topic_partition_stats(folder):
    g = defaultdict(list)
    for m in messages(folder, None):
        g[(m["topic"], m["partition"])].append(m)
    out = []
    for (t, p), ms in g.items():
        offs = [m["offset"] for m in ms]
        ts = [naive(m["timestamp"]) for m in ms]
        out.append((t, p, len(ms), min(offs), max(offs), max(offs) - min(offs) + 1 - len(ms), min(ts), max(ts),
                    sum(1 for m in ms if m["value"] is None), sum(1 for m in ms if m["key"] is not None)))
    return out


def offset_gaps(folder):
    g = defaultdict(list)
    for m in messages(folder, None):
        g[(m["topic"], m["partition"])].append(m["offset"])
    out = []
    for (t, p), offs in g.items():
        offs.sort()
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                out.append((t, p, a + 1, b - 1, b - a - 1))
    return out


def consumer_lag(folder):
    commits = load(folder, "stream_commits")
    queries = {c["query_name"] for c in commits}
    parts = defaultdict(list)
    for m in messages(folder):
        parts[m["partition"]].append(m["offset"])
    out = []
    for q in queries:
        for p, offs in parts.items():
            ends = [c["end_offset"] for c in commits if c["query_name"] == q and c["topic"] == TOPIC and c["partition"] == p]
            co = max(ends) if ends else None
            out.append((q, p, co, max(offs) + 1, sum(1 for o in offs if co is None or o >= co)))
    return out


def micro_batch_sizes(folder):
    commits = load(folder, "stream_commits")
    rows = {}
    when = defaultdict(list)
    for c in commits:
        k = (c["query_name"], c["batch_id"], c["topic"], c["partition"])
        rows[k] = max(rows.get(k, c["end_offset"]), c["end_offset"])
        when[(c["query_name"], c["batch_id"])].append(naive(c["committed_at"]))
    offs = defaultdict(set)
    for m in messages(folder):
        offs[(m["topic"], m["partition"])].add(m["offset"])
    count = Counter()
    for (q, b, t, p), e in rows.items():
        earlier = [bb for (qq, bb, tt, pp) in rows if qq == q and tt == t and pp == p and bb < b]
        if earlier:
            s = rows[(q, max(earlier), t, p)]
        else:
            s = min(offs[(t, p)]) if offs[(t, p)] else None
        if t == TOPIC and s is not None:
            count[(q, b)] += sum(1 for o in offs[(t, p)] if s <= o < e)
    return [(q, b, count[(q, b)], max(ws)) for (q, b), ws in when.items()]


def checkpoint_audit(folder):
    commits = load(folder, "stream_commits")
    ends = {}
    for m in load(folder, "profile_messages"):
        k = (m["topic"], m["partition"])
        ends[k] = max(ends.get(k, -1), m["offset"] + 1)
    vals = defaultdict(set)
    for c in commits:
        vals[(c["query_name"], c["batch_id"], c["topic"], c["partition"])].add(c["end_offset"])
    out = set()
    for (q, b, t, p), vs in vals.items():
        earlier = [v for (qq, bb, tt, pp), ws in vals.items() if qq == q and tt == t and pp == p and bb < b for v in ws]
        if earlier and min(vs) < max(earlier):
            out.add((q, b, t, p, "regressed"))
        if (t, p) not in ends or max(vs) > ends[(t, p)]:
            out.add((q, b, t, p, "beyond_log"))
        if len(vs) > 1:
            out.add((q, b, t, p, "conflict"))
    return list(out)


def replayed_messages(folder):
    g = defaultdict(list)
    for m in messages(folder):
        if m["value"]:
            g[bytes(m["value"])].append(m)
    out = []
    for v, ms in g.items():
        if len(ms) >= 2:
            f = min(ms, key=order_key)
            out.append((hashlib.md5(v).hexdigest(), message_id_text(f), len(ms), f["partition"], f["offset"]))
    return out


def late_messages(folder, lateness=dt.timedelta(minutes=10)):
    g = defaultdict(list)
    for m in messages(folder):
        g[m["partition"]].append(m)
    out = []
    for p, ms in g.items():
        ms.sort(key=lambda m: m["offset"])
        seen = None
        for m in ms:
            if seen is not None and m["timestamp"] < seen - lateness:
                out.append((p, m["offset"], naive(m["timestamp"]), floor_ms(seen - m["timestamp"])))
            seen = m["timestamp"] if seen is None else max(seen, m["timestamp"])
    return out


def stray_topic_messages(folder):
    ms = messages(folder, None)
    main = {key_status(decoded(m))[1] for m in ms if m["topic"] == TOPIC} - {None}
    g = defaultdict(list)
    for m in ms:
        if m["topic"] != TOPIC:
            g[m["topic"]].append(key_status(decoded(m))[1])
    return [(t, len(v), len(set(v) - {None}), len((set(v) - {None}) & main)) for t, v in g.items()]


def key_case_conflicts(folder):
    g = defaultdict(list)
    for m, d, norm in valid_messages(folder):
        g[norm].append(as_text(d["id"]))
    return [(k, len(set(v)), len(v)) for k, v in g.items() if len(set(v)) >= 2]


def undeclared_message_fields(folder):
    c = Counter()
    for m in messages(folder):
        t = utf8(m["value"])
        if t is None:
            continue
        try:
            pairs = json.loads(t, object_pairs_hook=lambda p: p, parse_constant=_no_constants)
        except ValueError:
            continue
        if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
            continue
        if json_object(t) is None:
            continue
        for k in {k for k, _ in pairs}:
            if k not in RECORD:
                c[k] += 1
    return list(c.items())


def isclose(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


# ---------------------------------------------------------------- ingest and repairs

def fetch_profiles(folder):
    out = []
    for r in responses(folder):
        failed = r["error"] is not None or r["body"] is None
        out.append((r["request_id"], None if failed else r["body"], failed))
    return out


def republish_lost_profiles(folder):
    arrived = {t.lower() for m in messages(folder) if (t := message_id_text(m)) is not None}
    own = defaultdict(dict)
    for a in load(folder, "produce_attempts"):
        own[a["request_id"]][a["attempt_id"]] = a["profile_id"]
    lost = {r: ids[max(ids)] for r, ids in own.items() if not any(i.lower() in arrived for i in ids.values())}
    return [(r[0], lost[r[0]], *r[1:]) for r in flatten_profiles(folder) if r[0] in lost]


def move_topic(folder):
    by_partition = defaultdict(list)
    for m in messages(folder):
        by_partition[m["partition"]].append(m)
    rows, offsets = [], {}
    for p, ms in by_partition.items():
        ms.sort(key=lambda m: m["offset"])
        offsets[p] = [m["offset"] for m in ms]
        rows += [(p, m["offset"], n, m["key"], m["value"], naive(m["timestamp"])) for n, m in enumerate(ms)]
    ends = defaultdict(int)
    commits = load(folder, "stream_commits")
    for c in commits:
        if c["topic"] == TOPIC:
            ends[c["query_name"], c["partition"]] = max(ends[c["query_name"], c["partition"]], c["end_offset"])
    resume = [(q, p, sum(o < ends[q, p] for o in offsets[p])) for q in {c["query_name"] for c in commits} for p in offsets]
    return rows, resume


def upsert_replay_idempotence(folder):
    before = {u["id"]: tuple(u[f] for f in CONTENT) + (naive(u["written_at"]),) for u in load(folder, "created_users")}
    out = []
    for row in stream_users_to_table(folder):
        change = "inserted" if row[0] not in before else "unchanged" if before[row[0]] == row[1:] else "updated"
        out.append((row[0], row[-1], change, "unchanged"))
    return out


def add_dob_column(folder):
    latest = latest_valid(folder)
    return [(*[u[f] for f in STORED], naive(u["written_at"]), as_text(latest[u["id"]][1].get("dob")) if u["id"] in latest else None)
            for u in load(folder, "created_users")]


def trace_requests(folder):
    ends = defaultdict(int)
    for c in load(folder, "stream_commits"):
        if c["query_name"] == "users_to_table" and c["topic"] == TOPIC:
            ends[c["partition"]] = max(ends[c["partition"]], c["end_offset"])
    by_id, own = defaultdict(list), defaultdict(list)
    for m, _, norm in valid_messages(folder):
        by_id[norm].append(m)
    for a in load(folder, "produce_attempts"):
        own[a["request_id"]].append(a)
    out = []
    for r in responses(folder):
        tries = own[r["request_id"]]
        found = [m for i in {a["profile_id"].lower() for a in tries} for m in by_id[i]]
        first = min(found, key=order_key) if found else {"partition": None, "offset": None}
        stage = ("loaded" if any(m["offset"] < ends[m["partition"]] for m in found) else "waiting" if found
                 else "lost" if any(a["error"] is None for a in tries) else "send_failed" if tries
                 else "fetch_failed" if r["error"] is not None or r["body"] is None else "not_sent")
        out.append((r["request_id"], r["run_id"], stage, first["partition"], first["offset"]))
    return out


def users_by_email(folder):
    latest = latest_valid(folder)
    address = {u["id"]: u["email"] for u in load(folder, "created_users")} | {i: as_text(d.get("email")) for i, (_, d) in latest.items()}
    return [(e.lower(), i) for i, e in address.items() if e]


def erase_users(folder, ids=None):
    users, tries = load(folder, "created_users"), load(folder, "produce_attempts")
    known = {u["id"] for u in users} | {a["profile_id"] for a in tries}
    ids = {i.lower() for i in (ids if ids is not None else [i for i in known if uuid_ok(i) and i.startswith("0")])}
    gone = [a for a in tries if a["profile_id"].lower() in ids]
    requests = {a["request_id"] for a in gone}
    out = {("created_users", u["id"]) for u in users if u["id"].lower() in ids}
    out |= {("produce_attempts", str(a["attempt_id"])) for a in gone}
    out |= {("profile_responses", str(r["request_id"])) for r in load(folder, "profile_responses") if r["request_id"] in requests}
    for m in load(folder, "profile_messages"):
        text = b"|".join([m["key"] or b"", m["value"] or b""]).lower()
        if any(i.encode() in text for i in ids):
            out.add(("profile_messages", f"{m['topic']}/{m['partition']}/{m['offset']}"))
    return out


def minimised(body):
    """The parsed body that is left, '' for a body that is no object."""
    if body is None:
        return None
    d = json_object(body)
    if d is None:
        return ""
    if not isinstance(d.get("results"), list) or not d["results"]:
        return {}
    kept = {}
    for path in REQUIRED:
        try:
            value = leaf(d["results"][0], path)
        except (KeyError, TypeError):
            continue
        *parents, name = path.split(".")
        at = kept
        for p in parents:
            at = at.setdefault(p, {})
        at[name] = value
    return {"results": [kept]}


def repair_invalid_messages(folder):
    handed, people = defaultdict(set), defaultdict(set)
    for a in load(folder, "produce_attempts"):
        if uuid_ok(a["profile_id"]):
            handed[a["request_id"]].add(a["profile_id"].lower())
    for r in responses(folder):
        d = json_object(r["body"])
        try:
            who = tuple(leaf(d["results"][0], p) for p in ("email", "login.username", "dob.date"))
        except (KeyError, TypeError, IndexError):
            continue
        if all(isinstance(w, str) for w in who):
            people[who] |= handed[r["request_id"]]
    out = []
    for m in messages(folder):
        d = decoded(m)
        if key_status(d)[0] == "valid":
            continue
        who = tuple((d or {}).get(f) for f in ("email", "username", "dob"))
        ids = people.get(who, set()) if all(isinstance(w, str) for w in who) else set()
        status = "unreadable" if d is None else ("no_match", "repaired")[len(ids)] if len(ids) < 2 else "ambiguous"
        out.append((m["partition"], m["offset"], naive(m["timestamp"]), status, min(ids) if status == "repaired" else None,
                    *[as_text((d or {}).get(f)) for f in RECORD[1:]]))
    return out
