"""Blocks of pages made up for the test."""

from retail_lake.llm.html_blocks import leaf_blocks


def test_head_may_be_left_open():
    head = "<meta charset=utf-8><title>A title</title><style>p {}</style><script>var x = '<p>no</p>';</script>"
    body = "<body><p>The article.<p>Its end.</body></html>"
    closed, left_open = (leaf_blocks(f"<html><head lang=en>{head}{end}{body}") for end in ("</head>", ""))
    assert [b.text for b in left_open] == ["The article.", "Its end."]
    assert left_open == closed
    assert [b.text for b in leaf_blocks(f"<head>{head}<p>No body tag")] == ["No body tag"]
    assert [b.text for b in leaf_blocks("<header>A header</header><head>")] == ["A header"]
