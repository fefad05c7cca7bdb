"""Brute-force versions of the jobs without an SQL form, written plainly with
numpy and pandas for small inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd


def scale(readings, bounds):
    lo = np.array([b[0] for b in bounds], dtype=float)
    hi = np.array([b[1] for b in bounds], dtype=float)
    return (np.asarray(readings, dtype=float) - lo) / (hi - lo)


def nearest(vec, centers):
    """(index, squared distance) of the nearest centre; ties to the first."""
    d2 = ((centers - vec[None, :]) ** 2).sum(axis=1)
    j = int(np.argmin(d2))
    return j, float(d2[j])


def day_end_clustering(batches: pd.DataFrame, center_ids, centers, bounds, n_features=34):
    """Replay the envelopes one by one, in seq_id order.

    Returns (answers, history, drives): answers as (seq_id, cluster_id, size),
    history as (seq_id, cluster, centroid, n), drives as
    serial -> (date_seconds, cluster, seq_id).
    """
    ids = list(center_ids)
    cur = np.array(centers, dtype=float)
    seen_seq, seen_key = set(), set()
    latest: dict[str, tuple[int, int, int]] = {}
    open_n = np.zeros(len(ids))
    open_s = np.zeros_like(cur)
    answers, history = [], []
    for b in batches.sort_values("seq_id").itertuples():
        if b.seq_id in seen_seq:
            continue
        seen_seq.add(b.seq_id)
        for st in b.states:
            r = st["readings"]
            if r is None or len(r) != n_features:
                continue
            key = (st["serial_number"], st["date"]["seconds"])
            if key in seen_key:
                continue
            seen_key.add(key)
            v = scale(r, bounds)
            j, _ = nearest(v, cur)
            open_n[j] += 1
            open_s[j] += v
            old = latest.get(key[0])
            if old is None or key[1] > old[0]:
                latest[key[0]] = (key[1], ids[j], b.seq_id)
        sizes: dict[int, int] = {}
        for _, c, _ in latest.values():
            sizes[c] = sizes.get(c, 0) + 1
        for c in dict.fromkeys(b.cluster_ids):
            answers.append((int(b.seq_id), int(c), sizes.get(int(c), 0)))
        if b.day_end:
            for j, cid in enumerate(ids):
                if open_n[j] > 0:
                    cur[j] = open_s[j] / open_n[j]
                history.append((int(b.seq_id), cid, [float(x) for x in cur[j]], int(open_n[j])))
            open_n[:] = 0
            open_s[:] = 0
    return answers, history, latest


def lloyd(points, weights, centers, max_iter=10, weighted=False):
    """Lloyd rounds from given centres until they stop moving or ``max_iter``."""
    x = np.asarray(points, dtype=float)
    w = np.asarray(weights, dtype=float) if weighted else np.ones(len(x))
    c = np.array(centers, dtype=float)
    for _ in range(max_iter):
        lab = np.array([nearest(p, c)[0] for p in x])
        new = c.copy()
        for j in range(len(c)):
            m = lab == j
            if m.any():
                new[j] = (x[m] * w[m, None]).sum(axis=0) / w[m].sum()
        if np.array_equal(new, c):
            break
        c = new
    return c
