"""Secret scan: passwords and keys, told from false alarms by a random forest.

A candidate is the value given to a name with a credential word in it, whatever its
length and characters, the password in an address or a database command, or a run of at
least ``LEAST_LENGTH`` key characters with a digit in it. Ordinary words, hashes, card numbers, identifiers and words with numbers look like that too,
so a forest judges each by its length, how often the kind of character changes,
how much of it a dictionary covers, the document's path, and the words on both sides.

Everything runs as built-in column functions in one pass: a text is split at its
candidates, the trained trees become a column expression, and the text can be put
together again with the secrets masked. Nothing is exploded or shuffled.

Defined cases: a null text has no findings and stays null; a null path counts as
unknown; repeated values are judged at each place; a text without candidates is
unchanged, character for character.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_LENGTH = 16
KEY = "[A-Za-z0-9+/_-]"
# '=' counts only as padding at the end: in NAME=value the name belongs to the text before the value.
PADDED = "(?![A-Za-z0-9+/=_-])"
# Possessive, so that no character is read more than a few times.
LONG = (
    rf"(?<!{KEY})(?=[A-Za-z+/_-]*+[0-9])(?:{KEY}{{{LEAST_LENGTH},}}+(?:={{1,2}}+{PADDED})?+"
    rf"|{KEY}{{{LEAST_LENGTH - 1}}}={PADDED}|{KEY}{{{LEAST_LENGTH - 2}}}=={PADDED})"
)
# A name with a credential word in it and the sign that gives it a value: db_password = , "token": , Authorization: Bearer
NAME = (
    r"(?<![A-Za-z0-9_.-])[A-Za-z0-9_.-]*?(?i:token|secret|passw(?:or)?d|passphrase|pwd|api[ _-]?key|access[ _-]?key"
    r"|private[ _-]?key|credential|authorization|auth(?!or))[A-Za-z0-9_.-]*+[\\\"'`\])]{0,3}+[ \t]*+[:=]{1,3}+>?+[ \t]*+"
    r"(?i:(?:bearer|basic)[ \t]++)?+"
)
QUOTE = r"\\?[\"'`]"
BARE = r"(?=[^=\s\"'`])"
# Its value: up to the same quote, or to a space, the next URL parameter or closing punctuation.
GIVEN = (
    rf"{NAME}(?:({QUOTE})(?!\1)[^\r\n]+?(?=(?<!\\)\1)"
    rf"|{BARE}[^\s\"'`]+?(?=&[A-Za-z0-9_.-]{{1,64}}=|[,;.)\]}}>]{{0,8}}(?:[\s\"'`]|$)))"
)
# postgres://user:value@host, and mysql -u user -pvalue
USER = r"://[^\s:/@\"'`]{0,64}+:"
COMMAND = r"(?i:mysql)[a-z]{0,8}+[^\r\n|;&]{0,160}?[ \t]-p(?=[^\s-])"
LOGIN = rf"{USER}[^\s/@\"'`]++(?=@)|{COMMAND}[^\s;|&]++"
CANDIDATE = f"(?:{GIVEN}|{LOGIN}|{LONG})"
OPENING = f"^(?:{NAME}(?:{QUOTE}|{BARE})|{USER}|{COMMAND})"
MASK = "<secret>"
BESIDE = 32
CREDENTIAL = r"(?i)(token|secret|passw(or)?d|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|bearer|auth)"
HARMLESS = (
    r"(?i)(commit|sha-?[0-9]*|md5|checksum|digest|hash|uuid|guid|card|order|invoice|phone|version|example|sample"
    r"|etag|integrity|base64,|article|sku|isbn|serial|build|revision|resolved|tracking|part n|item n)"
)
# Within the path of an address, not one of its parameters.
IN_ADDRESS = r"://[^\s\"'`<>?=&@]*$"
AFTER_USER = r"(://[^\s:/@]*:|[ \t]-p)$"
# The sentence goes on behind the value.
PROSE = r"^,?[ ]+[a-z]+([ ,.;:?!]|$)"
ASSIGNED = r"[=:]\s*[\"'`]?$"
QUIET_PATH = r"(?i)(test|example|sample|doc|fixture|mock)"
# Common English words; what they and the parts below cover of a candidate isn't random.
COMMON_WORDS = (
    "about after again against also always another answer because become been before began being best better between "
    "both build call came care carry case change children city close come could country course day different does done "
    "door down draw during each early earth enough even every example eyes face family father feel feet field find first "
    "follow food form found four friend give good great group grow hand hard head hear help here high hold home house "
    "idea important into just keep kind knew know land large last late learn leave left letter life light like line "
    "little live long look made make many mean might mile money more morning most mother move much must near need never "
    "next night nobody nothing often once only open other paper part people place plant point read real right river room "
    "said same school second seem sentence several should show side small some something soon sound spell stand start "
    "state still stop story study such take talk tell them then there these thing think those thought three together "
    "took tree turn under until very walk want watch water well went were what when where which while white whole will "
    "within without word work world would write year young"
)
PARTS = (
    "the|and|ing|tion|ment|ness|able|over|with|from|that|this|have|name|file|data|test|user|page|item|list|type|time|date|"
    "value|index|table|image|photo|video|order|phone|number|version|release|sample|default|placeholder|changeme|your|token|"
    "secret|password|access|private|client|key|http|html|www|com|org|net|config|class|function|method|object"
)
DICTIONARY = "|".join([*sorted(COMMON_WORDS.split(), key=len, reverse=True), PARTS])
# Frequent pairs of letters; random letters hold few of them.
PAIRS = (
    "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de|ri|ro|ic|ne|ea|"
    "ra|ce|li|ll|ma|us|ur"
)
# Beginnings by which issuers mark their keys; these need no credential word beside them.
ISSUED = r"^(AKIA|ASIA|gh[opsur]_|github_pat_|glpat-|sk[-_]|xox[a-z]-|AIza)"
# How code and templates refer to a value kept elsewhere.
REFERENCE = r"^[$({\[<*]|^[A-Za-z_.]+[(\[]|^[A-Za-z_]+\.[A-Za-z_.]+$|^[a-z]+(_[a-z]+)+$"
FEATURES = ["length", "changes", "covered", "digits", "distinct", "quiet_path", "credential", "harmless", "assigned"]
FEATURES += ["common", "symbols", "code", "issued", "in_address", "after_user", "prose"]
TREES, DEPTH, SEED = 25, 6, 7


def features(value: Column, before: Column, after: Column, path: Column) -> dict[str, Column]:
    """``FEATURES`` of one candidate, the text before and after it, and its document's path."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A")
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    size = F.length(value)
    flag = lambda found: F.coalesce(found, F.lit(False)).cast("double")
    return {
        "length": size.cast("double"),
        "changes": runs / size,
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), DICTIONARY, "")) / size,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
        "distinct": F.size(F.array_distinct(F.split(F.lower(value), ""))) / F.least(size, F.lit(36)),
        "quiet_path": flag(path.rlike(QUIET_PATH)),
        "credential": flag(before.rlike(CREDENTIAL)),
        "harmless": flag(before.rlike(HARMLESS) | value.rlike("^sha[0-9]+[-:]")),
        "assigned": flag(before.rlike(ASSIGNED)),
        "common": 1 - F.length(F.regexp_replace(F.lower(value), PAIRS, "")) / size,
        "symbols": F.length(F.regexp_replace(value, r"[\p{L}\p{M}\p{N}\s]", "")) / size,
        "code": flag(value.rlike(REFERENCE)),
        "issued": flag(value.rlike(ISSUED)),
        "in_address": flag(before.rlike(IN_ADDRESS)),
        "after_user": flag(before.rlike(AFTER_USER)),
        "prose": flag(after.rlike(PROSE)),
    }


OPENINGS = ['token = "', 'TOKEN = "', "api_key: ", "password='", "secret=", "access key: ", "Authorization: Bearer "]
ALARM_OPENINGS = ["in commit ", "sha256:", "md5 = ", "card ", "of the ", "and ", "order no. ", "id: ", "uuid ", "see "]
# What stands before a long random string that everyone may see.
SHOWN_OPENINGS = [
    "data:image/png;base64,", "url(data:font/woff2;base64,", 'integrity="', 'ETag: "', "--hash=sha256:", "article number ", "SKU ",
    "https://music.example.com/", "src=https://cdn.example.org/", "://www.example.net/watch/", '"resolved": "', "tracking no. ",
]
LOGIN_OPENINGS = ["postgres://app:", "https://ann:", "redis://:", "amqp://guest1:", "mysql -u root -p", "mysqldump -h db -p"]
CLOSINGS = ['"', '",', "'", "\n", "", ";", " "]
SENTENCES = [" where she went", " and then it", " of the", ", which was", " to do", " is here", " in the end."]
PASSWORD_WORDS = ["Summer", "winter", "Dragon", "hunter", "Admin", "welcome", "Qwerty", "monkey", "Berlin", "pass"]
PLAIN_VALUES = [
    "the", "a", "none", "None", "null", "true", "false", "string", "required", "your", "never", "enter", "reset", "optional",
    "get_password()", "self.token", "load(x", "getenv(name", "input(text", "user.password",
    "config.secret", "${DB_PASSWORD}", "os.environ[", "{token}", "<password>",
    "********", "changeme", "your_password", "undefined", "request.headers", "words", "forgotten", "settings", "invalid",
]
PATHS = ["src/app", "config/prod", "notes", "docs/guide", "tests/unit", "web"]


def starter_findings(spark: SparkSession, rows: int = 12_000) -> DataFrame:
    """Labelled findings to begin with: ``value, before, after, path, label`` (1 secret, 0 false alarm).

    They are drawn by rule: random keys of the usual shapes, mostly next to words
    that introduce credentials, and the strings most often mistaken for them:
    hashes, identifiers, long numbers, placeholders and names of variables, the last
    three also next to such words, data and addresses that everyone may see, and sentences
    that go on behind a word like "secret:". Replace or extend them with findings that people
    have labelled.
    """

    def draw(salt: str) -> Column:
        return F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 512)

    def pick(salt: str, options: list) -> Column:
        number = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1
        return F.element_at(F.array(*map(F.lit, options)), number.cast("int"))

    digits = F.substring(F.regexp_replace(draw("d"), "[a-f]", ""), 1, 16)
    base64 = F.regexp_replace(F.base64(F.unhex(draw("b"))), "[+/=\n\r]", "")
    uuid = F.regexp_replace(draw("u"), "^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "$1-$2-$3-$4-$5")
    name = F.concat_ws("_", pick("w1", ["user", "page", "your", "item"]), pick("w2", ["table", "version", "token"]), digits.substr(1, 6))
    keys = F.when(F.col("id") % 3 == 0, base64).when(F.col("id") % 3 == 1, draw("h")).otherwise(F.upper(draw("h")))
    variable = F.concat_ws(
        "_", pick("v1", ["S3", "DB2", "OAUTH2", "X509", "V1"]), pick("v2", ["SECRET", "API", "CLIENT"]), pick("v3", ["ACCESS_KEY", "AUTH_TOKEN", "PASSWORD"])
    )
    kind = F.col("id") % 5
    alarm = (
        F.when(kind == 0, draw("s").substr(1, 40)).when(kind == 1, uuid).when(kind == 2, digits).when(kind == 3, name).otherwise(variable)
    )
    letters = F.translate(draw("l"), "0123456789", "ghkmpqwxyz")
    word = F.concat(pick("p1", PASSWORD_WORDS), F.substring(digits, F.lit(1), pick("n0", [1, 2, 3, 4])), pick("p2", ["", "!", "#", "$", "?"]))
    short = F.when(kind < 2, word).when(kind == 2, letters.substr(1, 16)).otherwise(
        F.concat(F.substring(base64, F.lit(1), pick("n1", [7, 9, 11, 14])), pick("p3", ["", "!", "%", "@"]))
    )
    plain = F.when(kind < 3, pick("o1", PLAIN_VALUES)).when(kind == 3, F.concat_ws(" ", pick("o2", PLAIN_VALUES), pick("o3", PLAIN_VALUES)))
    plain = plain.otherwise(F.substring(digits, F.lit(1), pick("n2", [1, 2, 3, 4, 5])))
    # Every third finding is the value of a name with a credential word, of any length.
    given = F.pmod(F.xxhash64("id", F.lit("g")), F.lit(3)) == 0
    issued = F.concat(pick("i1", ["AKIA", "ASIA", "ghp_", "sk-", "AIza"]), F.upper(F.substring(base64, 1, 16)))
    secret = F.struct(
        F.when(given, short).when(kind < 2, issued).otherwise(F.substring(keys, F.lit(1), pick("n", [20, 24, 32, 40, 64]))).alias("value"),
        F.when(given, pick("k", OPENINGS)).when(kind < 2, pick("i2", ["of the ", "and ", "see ", ", ", ""])).otherwise(pick("k", [*OPENINGS, *OPENINGS, 'key = "', '= "'])).alias("before"),
    )
    other = F.struct(
        F.when(given, plain).otherwise(alarm).alias("value"),
        F.when(given, pick("a", OPENINGS))
        .when(kind < 2, pick("a", ALARM_OPENINGS))
        .otherwise(pick("a", [*OPENINGS, *ALARM_OPENINGS]))
        .alias("before"),
    )
    random = F.substring(F.concat(F.lit("k"), base64, base64), F.lit(1), pick("n3", [20, 23, 40, 64, 120]))
    login, closing, sentence = pick("l1", LOGIN_OPENINGS), pick("c", CLOSINGS), pick("c", SENTENCES)
    host = F.when(login.contains("://"), "@db.example.com/shop").otherwise(" shop")
    common = pick("o4", COMMON_WORDS.split())
    own = pick("o5", ["${DB_PASSWORD}", "<password>", "{password}", "$PASS", "$(cat", "[password]", "********"])

    def finding(value: Column, before: Column, after: Column) -> Column:
        return F.struct(value.alias("value"), before.alias("before"), after.alias("after"))

    place = F.pmod(F.xxhash64("id", F.lit("x")), F.lit(8))
    secret = (
        F.when(place == 0, finding(F.when(kind < 2, common).otherwise(short), login, host))
        .when(place == 1, finding(random, pick("k", OPENINGS), closing))
        .when(place == 2, finding(short, pick("k", OPENINGS), sentence))
        .otherwise(finding(secret["value"], secret["before"], closing))
    )
    other = (
        F.when(place == 0, finding(own, login, host))
        .when(place == 1, finding(F.when(kind == 0, digits).otherwise(random), pick("s", SHOWN_OPENINGS), closing))
        .when(place == 2, finding(common, pick("a", OPENINGS), sentence))
        .otherwise(finding(other["value"], other["before"], closing))
    )
    return (
        spark.range(rows)
        .select(F.floor(F.col("id") / 2).alias("id"), (F.col("id") % 2).cast("double").alias("label"))
        .select(F.when(F.col("label") == 1, secret).otherwise(other).alias("f"), pick("p", PATHS).alias("path"), "label")
        .select("f.*", "path", "label")
    )


def train_forest(findings: DataFrame) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings (``value, before, after, path, label``) of both labels."""
    given = ["value", "before", "after", "path", "label"]
    # Dealt first, so that how the findings are made isn't repeated within each feature; sorted, so that each run learns alike.
    rows = findings.select(given).repartition(8, "value", "before").sortWithinPartitions(given)
    columns = features(F.col("value"), F.col("before"), F.col("after"), F.col("path"))
    rows = rows.select("label", *(column.alias(name) for name, column in columns.items()))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featuresCol="x")
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="x").transform(rows))


def forest_score(model: RandomForestClassificationModel) -> Callable[[Column], Column]:
    """The forest as a column function of a struct of ``FEATURES``: the share of trees that say secret."""

    def grow(lines: list[str], at: Callable[[str], Column]) -> Column:
        line = lines.pop(0)
        if found := re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line):
            below = grow(lines, at)
            lines.pop(0)  # Else (feature ...)
            return F.when(at(FEATURES[int(found[1])]) <= float(found[2]), below).otherwise(grow(lines, at))
        return F.lit(float(line.split("Predict:")[1]))

    trees = [tree.toDebugString.strip().split("\n")[1:] for tree in model.trees]

    def score(x: Column) -> Column:
        votes = [grow(list(lines), x.getField) for lines in trees]
        return sum(votes[1:], votes[0]) / len(votes)

    return score


def find_secrets(text: Column, path: Column, score: Callable[[Column], Column]) -> Column:
    """All candidates of a text in order: ``value``, ``before`` (the text since the last one) and ``score``."""
    split = F.struct(
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split(text, CANDIDATE, -1).alias("parts")
    )

    def measure(found: Column) -> Column:
        def one(match: Column, at: Column) -> Column:
            opening = F.regexp_extract(match, OPENING, 0)
            value = F.substring(match, F.length(opening) + 1, F.length(match))
            before = F.concat(F.get(found["parts"], at), opening)
            # A long name is a candidate too, and still stands beside the value assigned to it.
            last = F.coalesce(F.get(found["values"], at - 1), F.lit(""))
            after = F.left(F.get(found["parts"], at + 1), F.lit(BESIDE))
            x = features(value, F.right(F.concat(last, before), F.lit(BESIDE)), after, path)
            return F.struct(value.alias("value"), before.alias("before"), F.struct(*(c.alias(n) for n, c in x.items())).alias("x"))

        return F.transform(found["values"], one)

    # In an array of one, so that the text is searched once however often the parts are used.
    measured = F.get(F.transform(F.array(split), measure), F.lit(0))
    return F.transform(
        measured, lambda m: F.struct(m["value"].alias("value"), m["before"].alias("before"), score(m["x"]).alias("score"))
    )


def secrets(docs: DataFrame, score: Callable[[Column], Column], path: str = "source") -> DataFrame:
    """``doc_id, occurrence, length, value_sha256, score``: one row per secret, the value itself left out.

    ``occurrence`` numbers a text's candidates from 0.
    """
    found = docs.select("doc_id", F.posexplode(find_secrets(F.col("text"), F.col(path), score)).alias("occurrence", "f"))
    return found.where("f.score > 0.5").select(
        "doc_id",
        "occurrence",
        F.length("f.value").alias("length"),
        F.sha2("f.value", 256).alias("value_sha256"),
        F.col("f.score").alias("score"),
    )


def mask_secrets(docs: DataFrame, score: Callable[[Column], Column], path: str = "source") -> DataFrame:
    """The documents with each secret in their text replaced by ``MASK``."""
    text = F.col("text")
    found = find_secrets(text, F.col(path), score)
    pieces = F.transform(
        found, lambda f: F.concat(f["before"], F.when(f["score"] > 0.5, MASK).otherwise(f["value"]))
    )
    rest = F.element_at(F.split(text, CANDIDATE, -1), -1)
    masked = F.when(text.rlike(CANDIDATE), F.concat(F.array_join(pieces, ""), rest)).otherwise(text)
    return docs.withColumn("text", masked)
