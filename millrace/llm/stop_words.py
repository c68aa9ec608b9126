"""Stop words, which are frequent in natural prose but rare in lists, menus and keyword spam."""

# The most common function words of each language.
STOP_WORDS_BY_LANGUAGE = {
    "de": "aber als am an auch auf aus bei das dem den der des die ein eine er es für hat im in ist"
    " mit nach nicht oder sich sie sind und von wie wird zu",
    "en": "a an and are as at be but by for from had has have he in is it not of on or she that the"
    " they this to was we were which will with you",
    "es": "a al como con de del el en es este ha la las le lo los más me no o para pero por que se"
    " si sin sobre su sus un una y ya",
    "fr": "à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par"
    " pas plus pour que qui se sont sur un une vous",
}

STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())
