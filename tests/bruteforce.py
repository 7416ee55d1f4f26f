"""Row-by-row models of the batch-wise loads, written from the rules alone.

They keep the whole state in Python dictionaries and walk batches and rows one
at a time, so they share no logic with the Spark plans they check. Only for
small inputs.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

MEASUREMENT_COLS = ["t_id", "t_basket", "spring_ref", "measured_at", "flow_lpm", "temperature_c",
                    "conductivity_us", "method", "quality", "remarks"]
SPRING_COLS = ["t_id", "t_basket", "t_ili_tid", "code", "name", "municipality", "kind", "yield_lpm",
               "elevation_m", "geometry", "status", "overflow_to", "tags", "remarks", "valid_from", "updated_at"]
SPRING_FEED_COLS = ["code", "t_id", "name", "t_basket", "municipality", "kind", "yield_lpm", "elevation_m",
                    "geometry", "tags", "valid_from", "remarks"]


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def start_counter(base: str) -> int:
    top = 0
    for t in ("dataset_defs", "basket_defs", "spring", "capture", "measurement"):
        for r in rows(base, t):
            if r["t_id"] is not None:
                top = max(top, r["t_id"])
    return top + 1


def _null_last(v):
    return (v is None, v if v is not None else 0)


def append_measurements(base: str) -> tuple[list[dict], dict[int, dict]]:
    """Final measurement rows and per-batch flags of the batch-wise append."""
    stored = [{c: r[c] for c in MEASUREMENT_COLS} for r in rows(base, "measurement")]
    keys = {(r["spring_ref"], r["measured_at"]) for r in stored}
    ids = {r["t_id"] for r in stored}
    baskets = {r["t_id"] for r in rows(base, "basket_defs")}
    springs = {r["t_id"] for r in rows(base, "spring")}
    feed = rows(base, "measurement_feed")
    counter = max([start_counter(base), *(r["t_id"] + 1 for r in feed if r["t_id"] is not None)])
    verdicts = {}
    for b in sorted({r["batch_no"] for r in feed}):
        batch = [r for r in feed if r["batch_no"] == b]
        f = dict.fromkeys(["null_required", "unknown_basket", "unknown_spring", "key_stored",
                           "key_repeated", "id_taken"], False)
        seen_keys, seen_ids = {}, {}
        for r in batch:
            if any(r[c] is None for c in ("t_basket", "spring_ref", "measured_at", "quality")):
                f["null_required"] = True
            if r["t_basket"] is not None and r["t_basket"] not in baskets:
                f["unknown_basket"] = True
            if r["spring_ref"] is not None and r["spring_ref"] not in springs:
                f["unknown_spring"] = True
            k = (r["spring_ref"], r["measured_at"])
            if None not in k:
                if k in keys:
                    f["key_stored"] = True
                seen_keys[k] = seen_keys.get(k, 0) + 1
            if r["t_id"] is not None:
                if r["t_id"] in ids:
                    f["id_taken"] = True
                seen_ids[r["t_id"]] = seen_ids.get(r["t_id"], 0) + 1
        if any(n > 1 for n in seen_keys.values()):
            f["key_repeated"] = True
        if any(n > 1 for n in seen_ids.values()):
            f["id_taken"] = True
        accepted = not any(f.values())
        verdicts[b] = {"rows": len(batch), "accepted": accepted, **f}
        if not accepted:
            continue
        explicit = [r["t_id"] for r in batch if r["t_id"] is not None]
        nxt = max([counter] + [i + 1 for i in explicit])
        for r in sorted((r for r in batch if r["t_id"] is None), key=lambda r: (r["spring_ref"], r["measured_at"])):
            r = dict(r)
            r["t_id"] = nxt
            nxt += 1
            batch.append(r)
        for r in batch:
            if r["t_id"] is None:
                continue
            stored.append({c: r[c] for c in MEASUREMENT_COLS})
            keys.add((r["spring_ref"], r["measured_at"]))
            ids.add(r["t_id"])
        counter = max(counter, nxt)
    return stored, verdicts


def _round2(v):
    if v is None:
        return None
    return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def upsert_springs(base: str, keep: tuple[str, ...] = (), states: list | None = None, counter: int = 1) -> tuple[list[dict], dict[int, dict]]:
    """Final spring rows and per-batch facts of the batch-wise spring upsert.

    ``states`` gets (batch, table after it), first of all the stored table. Ids are drawn from ``counter`` on at the earliest."""
    table = [{c: r[c] for c in SPRING_COLS} for r in rows(base, "spring")]
    baskets = {r["t_id"] for r in rows(base, "basket_defs")}
    feed = rows(base, "spring_feed")
    counter = max([counter, start_counter(base), *(r["t_id"] + 1 for r in feed if r["t_id"] is not None)])
    verdicts = {}
    states = states if states is not None else []
    states.append((None, table))
    for b in sorted({r["batch_no"] for r in feed}):
        states.append((b, table))
        batch = [r for r in feed if r["batch_no"] == b]
        index = {r["code"]: i for i, r in enumerate(table) if r["code"] is not None}
        codes = [r["code"] for r in batch if r["code"] is not None]
        repeated = len(codes) != len(set(codes))
        new_table = [dict(r) for r in table]
        changed, inserted = [], []
        matched = 0
        # Per merged row the spring it belongs to and the id it has then, as a repeated code is merged twice.
        claims, merged = [], set()
        for r in batch:
            incoming = {c: r[c] for c in SPRING_FEED_COLS}
            incoming["yield_lpm"] = _round2(incoming["yield_lpm"])
            if r["code"] is not None and r["code"] in index:
                matched += 1
                row = new_table[index[r["code"]]]
                merged.add(index[r["code"]])
                own_id = table[index[r["code"]]]["t_id"]
                claims.append((index[r["code"]], own_id if r["t_id"] is None or "t_id" in keep else r["t_id"]))
                for c, v in incoming.items():
                    if c == "code" or c in keep:
                        continue
                    if v is not None:
                        row[c] = v
                changed.append(row)
            else:
                row = {c: None for c in SPRING_COLS}
                row.update(incoming)
                row["status"] = "active"
                row["_extracted_at"] = r["extracted_at"]
                claims.append((len(new_table), r["t_id"]))
                new_table.append(row)
                changed.append(row)
                inserted.append(row)
        bad_basket = any(r["t_basket"] is None or r["t_basket"] not in baskets for r in changed)
        holders = {}
        for i, t_id in [*claims, *((i, r["t_id"]) for i, r in enumerate(table) if i not in merged)]:
            holders.setdefault(t_id, set()).add(i)
        id_taken = any(t_id is not None and len(holders[t_id]) > 1 for _, t_id in claims)
        accepted = not (repeated or bad_basket or id_taken)
        verdicts[b] = {"rows": len(batch), "matched": matched, "inserted": len(batch) - matched,
                       "repeated_code": repeated, "bad_basket": bad_basket, "id_taken": id_taken,
                       "accepted": accepted}
        if not accepted:
            continue
        nxt = max([counter] + [r["t_id"] + 1 for r in changed if r["t_id"] is not None])
        for r in sorted((r for r in inserted if r["t_id"] is None),
                        key=lambda r: (_null_last(r["code"]), r["_extracted_at"])):
            r["t_id"] = nxt
            nxt += 1
        counter = max(counter, nxt)
        for r in new_table:
            r.pop("_extracted_at", None)
        table = new_table
        states[-1] = (b, table)
    return table, verdicts


def upsert_measurements(base: str, states: list | None = None, counter: int = 1, springs: set | None = None, refused: list | None = None) -> list[dict]:
    """Final measurement rows of the batch-wise correction upsert; ``states`` and ``counter`` as in upsert_springs.

    ``springs`` has the ids of known springs if they aren't the stored ones; ``refused`` gets the rejected batches."""
    table = [{c: r[c] for c in MEASUREMENT_COLS} for r in rows(base, "measurement")]
    baskets = {r["t_id"] for r in rows(base, "basket_defs")}
    springs = springs or {r["t_id"] for r in rows(base, "spring")}
    feed = rows(base, "measurement_feed")
    counter = max([counter, start_counter(base), *(r["t_id"] + 1 for r in feed if r["t_id"] is not None)])
    states = states if states is not None else []
    states.append((None, table))
    for b in sorted({r["batch_no"] for r in feed}):
        states.append((b, table))
        batch = [r for r in feed if r["batch_no"] == b]
        index = {(r["spring_ref"], r["measured_at"]): i for i, r in enumerate(table)}
        keys = [(r["spring_ref"], r["measured_at"]) for r in batch if None not in (r["spring_ref"], r["measured_at"])]
        repeated = len(keys) != len(set(keys))
        new_table = [dict(r) for r in table]
        changed, inserted = [], []
        for r in batch:
            incoming = {c: r[c] for c in MEASUREMENT_COLS}
            k = (r["spring_ref"], r["measured_at"])
            if None not in k and k in index:
                row = new_table[index[k]]
                for c, v in incoming.items():
                    if v is not None:
                        row[c] = v
                changed.append(row)
            else:
                row = dict(incoming)
                new_table.append(row)
                changed.append(row)
                inserted.append(row)
        bad = any(any(r[c] is None for c in ("t_basket", "spring_ref", "measured_at", "quality"))
                  or r["t_basket"] not in baskets or r["spring_ref"] not in springs for r in changed)
        id_count = {}
        for r in new_table:
            if r["t_id"] is not None:
                id_count[r["t_id"]] = id_count.get(r["t_id"], 0) + 1
        taken = any(r["t_id"] is not None and id_count[r["t_id"]] > 1 for r in changed)
        if repeated or bad or taken:
            if refused is not None:
                refused.append(b)
            continue
        nxt = max([counter] + [r["t_id"] + 1 for r in changed if r["t_id"] is not None])
        for r in sorted((r for r in inserted if r["t_id"] is None), key=lambda r: (r["spring_ref"], r["measured_at"])):
            r["t_id"] = nxt
            nxt += 1
        counter = max(counter, nxt)
        table = new_table
        states[-1] = (b, table)
    return table
