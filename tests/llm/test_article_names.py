"""Names in the markup of an article take away site parts only."""

from pumpsignal.llm import page_text


def test_titles_with_site_words_stay():
    page = """<article><h1>T</h1><section id="related-work"><h2 id="search">Search</h2><p>One</p></section>
        <div class="section" id="social"><p class="search-theory">Two <a id="share">three</a></p></div>
        <div class="related">no</div><div class="share-buttons">no</div><div role="navigation">no</div>
        <div id="comments">no</div><p>Four</p></article>"""
    assert page_text.page_lines(page) == (["T", "Search", "One", "Two three", "Four"], [])


def test_headings_outside_an_article():
    page = '<h2 id="search">Search</h2><section id="related-work">One</section><div id="top-menu">no</div><div class="site-footer">no</div>'
    assert page_text.page_lines(page) == ([], ["Search", "One"])
