"""Invented web pages in which the main text is marked, to fit ``page_text`` on.

``data-main`` marks an element whose text, with that of its descendants, is main
text; ``data-other`` takes an element inside it out again.
"""

PAGES = (
    """<html><head><title>River levels fall</title></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li><li><a href=/sport>Sport</a></li></ul></nav>
<div class="ad">Half price boots this week only.</div><article data-main><h1>River levels fall</h1><p>Water in the lower valley dropped by a third of a metre overnight, the survey said.</p>
<p>Ferries run again from Monday, and the bridge stays closed to lorries.</p><p>Short.</p></article><footer>&copy; Valley Post. All rights reserved.</footer></body></html>""",
    """<html><body><header class="site-header"><h1><a href=/>The Kitchen Notebook</a></h1><p>Recipes for every day</p></header><div id="menu" class="menu"><a href=/a>Soups</a> <a href=/b>Bread</a></div>
<div class="cookie-notice"><p>We use cookies to make this site better. Read our policy for details.</p><button>Accept</button></div>
<div id="content" class="post" data-main><h2>Rye bread</h2><p>Mix the flour with warm water and leave it for a night.</p><ul><li>500 g of rye flour</li><li>a spoon of salt</li></ul>
<p>Bake for an hour, then let it cool before you cut it.</p><div class="share" data-other><a href=#>Share</a> <a href=#>Mail</a></div></div>
<div id="comments" class="comments"><h3>3 comments</h3><div class="comment"><p>I tried this with honey and it was very good, thank you.</p></div><div class="comment"><p>Mine was too dry. What did I do wrong?</p></div></div>
<div class="footer"><p>Written in a small kitchen. <a href=/about>About</a></p></div></body></html>""",
    """<html><body><div class="topbar"><a href=/login>Log in</a></div><main data-main><section><h1>Night trains</h1><p>Three new lines open in the spring, with beds for four hundred people.</p><blockquote><p>We had not expected so many to ask for it.</p></blockquote>
<aside class="related" data-other><h4>Read also</h4><ul><li><a href=/1>Old stations</a></li><li><a href=/2>Slow travel</a></li></ul></aside><p>Tickets go on sale in March.</p></section></main>
<aside class="sidebar"><h3>Most read</h3><ol><li><a href=/3>Ten walks</a></li><li><a href=/4>A guide to maps</a></li></ol><div class="banner advert">Sleep better with our pillows. Order today.</div></aside>
<form action=/subscribe><p>Subscribe to our newsletter for weekly stories.</p><input name=mail><button>Send</button></form><footer><p>Contact: Station Road 4. <a href=/terms>Terms</a></p></footer></body></html>""",
    """<html><body><table><tr><td class="navigation"><a href=a>Index</a><br><a href=b>Archive</a></td><td class="text" data-main><h1>On keeping bees</h1><p>A hive wants a dry place that the morning sun reaches.</p><p>In winter, leave it alone.</p>
<table><tr><th>Month</th><th>Work</th></tr><tr><td>April</td><td>Check the queen</td></tr></table></td></tr></table><p class="copyright">Copyright by the bee society.</p></body></html>""",
    """<html><body><div class="wrapper"><div class="nav"><ul><li><a href=/>Start</a></li><li><a href=/faq>Help</a></li></ul></div><div class="article-body" data-main><h1>How the vote went</h1><div>The council voted nine to four for the new school.</div><div>Building starts next year. The old house becomes a library.</div>
<div class="advertisement" data-other>Cheap loans, quick and easy. Call now!</div><div>Parents had asked for it since the fire.</div></div><div class="disqus reader-comments"><p>About time. My children waited for years.</p></div><div class="legal">All content is protected.</div></div></body></html>""",
    """<html><body><nav class="breadcrumbs"><a href=/>Home</a> &gt; <a href=/blog>Blog</a></nav><article class="entry" data-main><header><h1>Sharpening a plane</h1></header><p>Start with a flat stone. Ten strokes are enough.</p><pre>angle = 25</pre><figure><figcaption>The iron before work</figcaption></figure><h2>The last step</h2><p>Polish it on leather.</p>
<section class="comments" data-other><h3>Comments</h3><p>Does this work for chisels as well? I would like to know.</p></section></article><div class="popup notice"><p>You have read two of three free stories this month.</p></div><footer class="site-footer"><ul><li><a href=/privacy>Privacy</a></li></ul></footer></body></html>""",
    """<html><body><nav><a href=1>Un</a><a href=2>Deux</a></nav><div class="ad">Un hiver au soleil, pas cher.</div><article data-main><h1>Le port</h1><p>Les bateaux rentrent tard, et le marché ouvre à midi.<p>Le prix du poisson monte.<p>Fin.</article><footer>Le Port, journal local. Tous droits.</footer></body></html>""",
    """<html><body><div id="header"><img src=logo.png><p>Your daily paper</p></div><div id="main-content" data-main><p>The museum shows forty paintings that nobody had seen since the war.</p><p>Entry is free on Sundays.</p></div><div id="sidebar" class="widget"><p>Weather: rain in the north, dry in the south.</p><form><input><p>Search this site</p></form></div><div id="footer"><p>Printed on paper from old paper.</p></div></body></html>""",
    """<html><body><nav class="main-nav"><a href=/>Home</a> <a href=/travel>Travel</a></nav><div class="story" data-main><h1>Two days in the hills</h1><p>The bus leaves at seven and climbs for an hour.</p><div class="ad advertisement" data-other>New tents in store now.</div>
<p>From the last stop a path leads to the lake, which is cold even in August.</p><nav class="toc menu" data-other><ul><li><a href=#1>Day one</a></li><li><a href=#2>Day two</a></li></ul></nav><p>Take bread and a map.</p><form class="newsletter" data-other><p>Get the next story by mail.</p></form>
<div class="comments" data-other><div class="comment"><p>We walked there last year and met nobody all day.</p></div></div></div><div class="sidebar"><div class="ad advert"><p>Buses to the hills, every day of the week.</p></div></div><footer><p>Hills and Lakes magazine.</p></footer></body></html>""",
    """<html><body><header class="masthead"><p>Independent since 1911</p></header><div class="notice alert"><p>Our office is closed on Friday.</p></div><article data-main><h1>Why the clocks stopped</h1><p>A pigeon had built its nest between the wheels.</p><aside class="promo ad" data-other><p>Clocks for every wall, half price.</p></aside><p>The tower is open again.</p></article>
<section id="comments" class="comments"><p>Poor pigeon! I hope that it found a better place.</p><p>I was late for work that day.</p></section><aside class="sidebar related"><p>More from the town: a new well.</p></aside><footer class="footer"><p>Made in the old mill.</p></footer></body></html>""",
    """<html><body><div class="navbar"><a href=/>Home</a></div><div class="story content" data-main><h1>Packing light</h1><p>Three shirts are enough.</p><ul><li>soap</li><li>a needle and thread</li></ul><ol><li>Roll the shirts.</li><li>Fill the shoes.</li></ol><p>Leave the rest at home.</p></div><div class="footer">All rights reserved.</div></body></html>""",
    """<html><body><header><a href=/>The Gazette</a></header><main class="main content" data-main><section><h2>Salt</h2><p>It was once worth its weight in silver.</p><blockquote><p>No salt, no soldiers.</p></blockquote></section><section><h2>Pepper</h2><p>It came by ship.</p></section></main><footer><p>The Gazette, by post.</p></footer></body></html>""",
    """<html><body><ul class="nav menu"><li><a href=/>Start</a></li></ul><div id="content" class="post entry text" data-main><div class="body"><h1>A cold spring</h1><p>The plums came late.</p><ul><li>plums: June</li><li>pears: August</li></ul></div></div><div class="sidebar widget"><p>Seeds by mail.</p></div></body></html>""",
)
