from collections import defaultdict

from riskmart.llm.repeated_lines import BLANKS, drop_repeated_lines

LONG = "This line is long enough to count as a repeated one."


def plain(rows, chars, least):
    """The same removal, straight over a list of documents."""
    key = lambda x: x.encode().strip(BLANKS).lower().decode()
    holders = defaultdict(set)
    for i, t in rows:
        for x in (t or "").split("\n"):
            if i is not None and len(key(x)) >= chars:
                holders[key(x)].add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if i is None or len(own := holders[key(x)]) < least or i == max(own)]
        out.append((i, None if t is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_a_plain_removal(documents, odd_texts):
    rows = odd_texts + [(100 + i, f"Own line of {i}.\n  {LONG.upper() if i % 2 else LONG}\t\n{LONG}\nend") for i in range(9)]
    rows += [(200 + i, "é" * 39 + "\n" + "É" * 40) for i in range(6)] + [(300 + i, LONG[::-1]) for i in range(4)]
    rows += [(105, LONG), (None, LONG), (None, None)]
    got = sorted(map(tuple, drop_repeated_lines(documents(rows)).collect()), key=str)
    assert got == plain(rows, 40, 5)


def test_empty_table_gives_no_rows(documents):
    assert drop_repeated_lines(documents([])).count() == 0
