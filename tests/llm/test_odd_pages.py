"""Pages that authors never meant to write; all made up for the tests."""

import time

import pytest

from vigil.llm.html_text import render


@pytest.mark.parametrize("page", [
    "<table><tr><td>" * 600 + "seen", "<ol start=" + "9" * 5000 + "><li>seen</ol>",
    "<table><tr><td colspan=" + "9" * 5000 + ">seen</table>", "<style>@media (max-width:1.2.3px){p{display:none}}</style><p>seen"])
def test_odd_numbers_and_depths_still_show_the_text(page):
    assert "seen" in render(page)


@pytest.mark.parametrize("part", ["</i>", '<a "', "<style>", "<b></p>", "<table></p>", "<!--", "<div>", "<li>"])
def test_time_grows_with_the_page(part):
    started = time.process_time()
    render("<div>" * 3000 + part * 50_000)
    assert time.process_time() - started < 10


def test_selectors_of_several_names_hide_what_they_mean():
    style = "<style>div.ad, .menu .old, ul > b {display:none} p.x.y{display:none}</style>"
    page = ("<div class=ad>no</div><p class=ad>one</p><div class=menu><i><u class=old>no</u></i></div><u class=old>two</u>"
            "<ul><b>no</b><li><b>three</b></ul><p class='y x'>no</p><p class=x>four</p>")
    assert render(style + page).split() == ["one", "two", "-", "three", "four"]


def test_text_after_the_last_tag_stays():
    assert render("<p>a</p> b < c <!-- gone") == "a\n\nb < c"
