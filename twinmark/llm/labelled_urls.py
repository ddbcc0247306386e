"""A small invented table of web addresses, judged by hand: which to keep out of a corpus."""

# Link farms, counterfeit and pill shops, gambling, adult and scam pages.
BLOCK = """
https://spam-links.test/en/10
http://www.link-farm.test/en/204?page=2
https://seo-spam.test/buy-backlinks
http://article-farm.test/de/77/
https://content-farm.test/en/12.html
https://www.cheap-meds.test/en/55
http://cheap-pills-online.test/no-prescription
https://pills-shop.test/fr/3
http://best-pills.test/en/8#top
https://buy-viagra.test/discount
https://www.cheap-watches.test/replica
http://replica-bags.test/en/sale
https://cheap-tickets-deal.test/en/9
https://casino-bonus.test/en/free-spins
http://www.online-casino.test/jackpot
https://poker-win.test/es/bonus
http://bet-casino.test/en/400
https://slots-jackpot.test/play
https://xxx-videos.test/en/21
http://free-porn.test/hot
https://adult-cams.test/live
http://sex-dating.test/en/7
https://quick-loans.test/payday
http://payday-loan.test/en/apply-now
https://free-iphone.test/winner
http://you-won-prize.test/claim
https://crypto-double.test/giveaway
http://free-download-crack.test/keygen
https://warez-crack.test/en/serial
http://miracle-diet-pills.test/order
https://spamhost.test/en/1?ref=x
http://spam.test/fr/88/
https://link-exchange-farm.test/es/6
http://cheap-seo-links.test/en/60
"""

# Ordinary sites, among them names without a meaning.
ALLOW = """
https://www.city-library.test/en/opening-hours
https://news.daily-herald.test/en/2021/politics
https://blog.anna.test/en/333
https://m.weather.test/fr/12
http://docs.toolkit.test/en/guide.html
https://www.university.test/de/research
https://museum.test/en/collection/55
http://blog.garden.test/en/960
https://recipes.test/es/soup?page=2&ref=x
https://www.railway.test/timetable/en/14
https://forum.astronomy.test/en/thread/8123
https://en.encyclopedia.test/wiki/Volcano
https://www.school.test/fr/825
http://parliament.test/en/debates/25#top
https://health.ministry.test/en/685
https://blog.travel-notes.test/de/853/
https://m.football.test/en/474.html
https://www.orchestra.test/en/148.html
https://history.test/en/777
http://www.bakery.test/en/450
https://maps.test/en/533/
https://code.test/project/readme
https://physics-journal.test/en/articles/728
http://blog.woodwork.test/en/369#top
https://www.thander.test/en/471
https://toranti.test/de/612?utm_source=feed
http://blog.rinthes.test/fr/65.html
https://m.hathing.test/en/671
https://ontiver.test/es/874#top
http://theandor.test/en/328/
https://blog.erenthat.test/es/978?page=2&ref=x
https://www.stiones.test/en/217
http://inather.test/fr/414
https://thestion.test/en/762
https://blog.neroth.test/en/455?utm_source=feed
http://edantith.test/en/519
https://www.therous.test/en/618/
https://hentionth.test/en/785.html
http://m.leauxier.test/fr/90
https://www.querencia.test/es/51
https://schenhaus.test/de/31
http://blog.ormenta.test/es/17/
https://thinthen.test/en/977
https://www.andreth.test/en/25
http://theror.test/en/231#top
https://blog.thesand.test/de/925
https://m.tionath.test/en/6
http://ththere.test/en/44
https://thting.test/fr/700?utm_source=feed
https://blog.tiones.test/en/8
"""


def rows() -> list[tuple[str, float]]:
    """``(url, label)``; label 1 means keep out."""
    return [(url, 1.0) for url in BLOCK.split()] + [(url, 0.0) for url in ALLOW.split()]
