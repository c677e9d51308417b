"""Plain restatements that the tests compare results with."""

import heapq
import re


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rule_counts(text):
    text, found = text or "", words(text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if words(line)]
    return (
        len(found),
        sum(map(len, found)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(rows, width, percent):
    """(doc_id, set size, smallest linked doc_id) of each row, comparing all pairs."""
    sets = []
    for _, text in rows:
        found = words(lower(text))
        grams = [tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))]
        sets.append(frozenset(grams) if found else frozenset())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                old = root[a]
                root = [root[b] if r == old else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return sorted((rows[i][0], len(sets[i]), least[root[i]]) for i in range(len(rows)))


def without_repeats(rows, length):
    """doc_id and remaining bytes of each row, looking every string up among the earlier ones."""
    seen, left = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i : i + length])
        left.append((doc_id, bytes(b for i, b in enumerate(data) if i not in gone)))
    return left


def clusters(rows, first, rounds):
    """(vec_id, cluster, squared distance) of each row, comparing every vector with every centroid."""
    centroids = [list(v) for v in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((apart(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in rows]
        for i in range(len(centroids)):
            mine = [v for (_, v), c in zip(rows, found, strict=True) if c == i]
            if mine:
                centroids[i] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows)


def cheapest_edits(turns):
    """(cost, audit, roles) of the best repair of ``turns (initial, fault)``, trying all edits cheapest first."""
    follows = {"start": {"s": "system", "u": "open"}, "system": {"u": "open"}, "pair": {"u": "open"}, "open": {"a": "pair"}}
    waiting, seen = [(0, "", 0, "start", "")], set()
    while True:
        cost, audit, done, state, roles = heapq.heappop(waiting)
        if (done, state) in seen:
            continue
        seen.add((done, state))
        if done == len(turns) and state in ("start", "pair"):
            return cost, audit, roles
        for role in set("ua") & set(follows[state]):
            heapq.heappush(waiting, (cost + 3, audit + "I", done, follows[state][role], roles + role))
        if done < len(turns):
            initial, fault = turns[done]
            heapq.heappush(waiting, (cost + 4, audit + "D", done + 1, state, roles))
            if fault in (None, "truncated"):
                stay = cost + (3 if fault else 0)
                if initial in follows[state]:
                    heapq.heappush(waiting, (stay, audit + "K", done + 1, follows[state][initial], roles + initial))
                for role in set("ua") & set(follows[state]):
                    heapq.heappush(waiting, (stay + 3, audit + "R", done + 1, follows[state][role], roles + role))


def licenses(text, templates, phrases, names, threshold):
    """(base labels, labels, score) of a text, looking at every stretch of it for every template."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    found = split(text)
    stands = lambda phrase: any(found[i : i + len(phrase)] == phrase for i in range(len(found)))
    base = {label for phrase, label in phrases.items() if stands(split(phrase))}
    labels, score = set(), 1.0 if base else 0.0
    for label, template in templates.items():
        wanted, named = set(split(template)), set(split(names.get(label, "")))
        length = 2 * (len(template.split()) + 8)
        stretches = [wanted & set(found[i : i + length]) for i in range(len(found))]
        share = max((len(s) / len(wanted) for s in stretches if named <= s), default=0)
        if share >= threshold - 1e-12:
            labels.add(label)
            score = max(score, share)
    larger = lambda a: any(set(split(templates[a])) < set(split(templates[b])) for b in labels)
    return ",".join(sorted(base)), ",".join(sorted(base | {x for x in labels if not larger(x)})), score
