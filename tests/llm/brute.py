"""Slow, direct versions of the text operators, to hold their results against."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def near_groups(docs, words=3, distance=2):
    prints = {}
    for doc_id, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    links = []
    for i, value in enumerate(values):
        links += [(ids[i], ids[j]) for j in np.flatnonzero(np.bitwise_count(values ^ value) <= distance) if j > i]
    root = roots(ids, links)
    return {(i, f"{prints[i]:016x}", root[i]) for i in ids}


def token_rows(docs, tokenizer, end):
    out, start = set(), 0
    for doc_id, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]
        out.add((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def leaks(docs, items, window=13):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item_id, text in items:
        found = words(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            windows[tuple(found[i : i + window])].add(str(item_id))
    lengths = {len(w) for w in windows}
    out = set()
    for doc_id, text in docs:
        found = words(text)
        hit, names = set(), set()
        for i in range(len(found)):
            for n in lengths:
                if i + n <= len(found) and (got := windows.get(tuple(found[i : i + n]))):
                    hit.update(range(i, i + n))
                    names |= got
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.add((doc_id, len(found), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(found)))
    return out


def copies(docs):
    text_of = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in docs}
    least, size = {}, Counter(text_of.values())
    for i in sorted(text_of, reverse=True):
        least[text_of[i]] = i
    return {(i, least[t], size[t], least[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in text_of.items()}


def repeats(docs, length=400):
    texts = {i: (text or "").encode() for i, text in docs}
    seen = Counter(t[p : p + length] for t in texts.values() for p in range(len(t) - length + 1))
    out = set()
    for i, t in texts.items():
        gone = np.zeros(len(t) + 1, int)
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p] += 1
                gone[p + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        spans = int(np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        out.add((i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def personal(docs):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    out = set()
    for doc_id, text in docs:
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if ok(m[0])] for k, (p, ok) in kinds.items()}
        joined = ",".join(s for found in spans.values() for s in found)
        out.add((doc_id, *map(len, spans.values()), hashlib.sha256(joined.encode()).hexdigest()))
    return out
