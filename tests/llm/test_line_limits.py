"""Which shared lines count as boilerplate, on invented documents."""

from bridgeledger.llm import line_quality

#: Digits of a line all count as one, so its words are spelled with letters.
LETTERS = str.maketrans("0123456789", "abcdefghij")


def test_limits_do_not_rise_with_the_host_and_short_lines_count(spark):
    def text(i):
        lines = [" ".join(f"{i} {j}".translate(LETTERS) for j in range(60))]
        lines += ["read our other stories"] * (i < 60) + ["About us"] * (i < 55) + ["Chance"] * (i < 40) + ["}"]
        return "\n".join(lines)

    rows = [(i, text(i), "large") for i in range(1000)]
    rows += [(2000 + i, text(3000 + i) + "\nall rights are reserved" * (i < 4), "small") for i in range(20)]
    found = {r["doc_id"]: r["removed_lines"] for r in line_quality.judge(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0] == [] and sorted(found[1]) == [1, 2] and found[57] == [1] and found[500] == []
    assert [found[2000 + i] for i in range(5)] == [[], [2], [2], [2], []]


def test_lines_without_letters_stay(spark):
    """Rows of a table of numbers differ although all digits count as one."""
    rows = [(i, f"{' '.join(f'{i} {j}'.translate(LETTERS) for j in range(60))}\n{i} 12 {i * 7} 3.5 {i + 4} 99", "h") for i in range(30)]
    found = line_quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["removed_lines"] == [] for r in found)
