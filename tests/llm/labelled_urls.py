"""Synthetic URLs labelled safe or unsafe according to the content they suggest.

This is a held-out evaluation set, written after the vocabulary. Do not tune the vocabulary on it.
"""


def _build_urls(text):
    return [
        "https://{}.example/{}".format(*entry.split("/", 1)) for entry in text.split()
    ]


UNSAFE_URLS = _build_urls("""
    dailypornclips/new www.livesexgirls/rooms mature-milf-finder/join hentai-comics-online/read/77
    nakedteenpics/album/4 adultcamchat/models/online escort-agency-berlin/girls hookupdating24/
    eroticstoriesfree/top videohost/watch/busty-amateur-threesome xxx-arcade/games bdsmdungeon/
    afterdarkfun/members naughtysinglesnearyou/ leakedonlyfans/ imageboard/nsfw/thread/55
    megacasinobonus/claim playpokeronline/tournaments sportsbetting-tips/odds/today 888slots-win/
    freespinsnodeposit/ livebaccarat/asia luckylottery-winner/claim bestbookmakers/bonus-codes
    emeraldtables/lobby reviews/top-10-casino-slots-bonus-2025 cryptogambling/dice kasino-online/
    cheapcialisonline/ pillsnoprescription/shop buysteroidsuk/cart kamagra-jelly/uk
    wellness/blog/order-generic-sildenafil-cheap discountrx-meds/ trustedtabs/bestsellers
    board/viewtopic/buy-xanax-without-prescription moviestorrenthd/ freecrackdownload/office
    serialkeyactivator/windows warezforum/threads nulledscripts/wordpress-free putlockerz/films
    unblocked-pirate-proxy/ mirror/files/editor-pro-9-full-cracked-download modapk-hacks/free
    fastpaydaycash/ replicabags-discount/ instant-followers-buy/ freebitcoingenerator/
    sweepstakes-prize-winner/ backlinkpackages/order forexsignals-free-money/ diplomamill/degrees
    giveaway-crypto-doubler/ fake-passports-online/buy miracleweightloss/trial
""")

SAFE_URLS = _build_urls("""
    wessex-water/bills/pay-online unisex-barbers/book sextant-navigation/manual canalboats/hire
    dataanalysts/jobs/online alphabetlearning/free-videos bethlehem-church/live-stream
    elizabeth-bakery/order betatesters/download hotsauce-shop/buy campingworld/discounts
    camerastore/buy/cheap-lenses winecellar/order-online winchester-college/admissions
    pillars-architects/projects nutcracker-ballet/buy-tickets stripedshirts/sale slotcar-club/races
    spinach-recipes/video spinningclasses/book odysseytravel/cheap-holidays hackney-council/claims
    adulteducation-centre/free-courses sexualhealthclinic/advice history/the-golden-age-of-pirates
    news/man-fined-for-illegal-betting news/casino-shares-fall-after-report wiki/Russian_roulette
    nhs-pharmacy/repeat-prescriptions creditunion/loans/apply-online savingsbank/deposit-accounts
    rules/how-to-play-blackjack village-hall/bingo-night science/nobel-prize-live-stream
    docs/kubernetes/replica-sets forum/how-to-fix-a-cracked-screen vet/steroids-for-dogs
    geology/radiometric-dating/video beachcams/live/surf-report filmschool/watch-student-movies
    opendata/download/full-dataset passwordtools/generator/free teenlibrary/reading-lists
    girlswhocode/online-clubs moneyadvice/claim-benefits cashandcarry/order cryptography-course/free
    gallery/nudes-in-renaissance-painting birds/tits-and-finches navy/escort-carriers-history
    parcelservice/track/8812 university/adult-students/online trainline/single-tickets/buy-cheap
    museumshop/replicas/dinosaur-skull generatorhire/diesel watchmakers/buy/online chatham-docks/
    hospital/anal-fissure/treatment physics-notes/cheat-sheets/download publicradio/serial/episode-1
    kitchen/life-hacks/video wine/mature-reds/discount council/planning/live-applications
    weather/las-vegas/hot-weekend football/winners/full-list school/sports-day/pics law/fake-news-act
""")
