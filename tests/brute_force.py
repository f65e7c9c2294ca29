"""The ranking computed the slow way, row by row in plain Python.

It follows the detail-relation definition literally: join each ticket of
the period with every roster-matching address row of its last updater,
count per account over those rows, order each address's rows, take the
first row for the slot and the last for the values, score and sort.
"""

from __future__ import annotations

WEIGHTS = (1.5, 2.5, 1.0, 3.0, 1.5)


def ranking(tickets, users, user_emails, roster, start, end):
    names = {u[0]: (u[1], u[2]) for u in users}
    keys = {e.lower() for e, _ in roster if e is not None}
    rows = []
    for t in tickets:
        tid, _, created, modified, solved, status, creator, updater = t
        if modified is None or not (start <= modified <= end) or updater not in names:
            continue
        for uid, email in user_emails:
            if uid == updater and email is not None and email.lower() in keys:
                rows.append((uid, email, tid, created, solved, status, creator))
    counters = {}
    for uid, _, _, created, solved, status, creator in rows:
        c = counters.setdefault(uid, [0, 0, 0, 0, 0])
        c[0] += created is not None and created >= start and creator == uid
        c[1] += 1
        c[2] += status == 4
        c[3] += status == 5
        c[4] += status == 6 and solved is not None and start <= solved <= end
    by_email = {}
    for uid, email, tid, created, *_ in rows:
        by_email.setdefault(email, []).append((uid, tid, created))

    def order(r):
        uid, tid, created = r
        return (-counters[uid][4], created is not None, created or 0, tid)

    out = []
    for email, items in by_email.items():
        items.sort(key=order)
        first, last = items[0], items[-1]
        c = counters[last[0]]
        score = sum(w * v for w, v in zip(WEIGHTS, c))
        out.append((score, order(first), email, names[last[0]][0], tuple(c)))
    out.sort(key=lambda x: (-x[0], x[1], x[2]))
    return [(i + 1, email, first, counts, score) for i, (score, _, email, first, counts) in enumerate(out)]
