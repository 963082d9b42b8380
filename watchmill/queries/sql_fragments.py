"""Common table expressions (CTEs) and other SQL fragments shared by the queries."""

GENRE_LIST = """['Action', 'Animation', 'C Drama', 'Comedy', 'Drama', 'Horror', 'K Drama', 'Music',
    'News', 'Reality Show', 'Romance', 'Sports', 'TV Channel']"""

FILE_DAY = r"""CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.json')
    THEN try_strptime(file_name[:8], '%Y%m%d')::DATE END"""

FOLDER_DAY = """CASE WHEN regexp_matches(folder, '^[0-9]{8}')
    THEN try_strptime(folder[:8], '%Y%m%d')::DATE END"""

CONTENT_TYPE_EXPR = """CASE WHEN AppName = 'CHANNEL' THEN 'Truyen Hinh'
    WHEN AppName IN ('FIMS', 'VOD') THEN 'Phim Truyen'
    WHEN AppName IN ('KPLUS', 'SPORT') THEN 'The Thao'
    WHEN AppName = 'CHILD' THEN 'Thieu Nhi'
    WHEN AppName = 'RELAX' THEN 'Giai Tri' END"""

TOTAL_COLUMNS = """Total_Giai_Tri, Total_Phim_Truyen, Total_The_Thao, Total_Thieu_Nhi,
    Total_Truyen_Hinh"""

RECORDS = """records AS (
    SELECT file_name, _id, _source.Contract AS Contract, _source.AppName AS AppName,
        _source.TotalDuration AS TotalDuration
    FROM viewing_log
)"""

VIEWS = f"""{RECORDS}, views AS (
    SELECT Contract, {CONTENT_TYPE_EXPR} AS Type, TotalDuration, {FILE_DAY} AS Date,
        strftime(Date, '%Y%m') AS month
    FROM records
    WHERE Contract <> '0' AND Type IS NOT NULL AND Date IS NOT NULL
)"""


def profiles(source: str, group_keys: str = "Contract") -> str:
    """Build a subquery that computes the profile and active days for each group of views."""
    return f"""(
    SELECT {group_keys}, {TOTAL_COLUMNS},
        CASE greatest({TOTAL_COLUMNS})
            WHEN Total_Truyen_Hinh THEN 'Truyen Hinh' WHEN Total_Phim_Truyen THEN 'Phim Truyen'
            WHEN Total_The_Thao THEN 'The Thao' WHEN Total_Thieu_Nhi THEN 'Thieu Nhi'
            WHEN Total_Giai_Tri THEN 'Giai Tri' END AS MostWatch,
        Taste, CASE WHEN ActiveDays > 4 THEN 'High' ELSE 'Low' END AS Active, ActiveDays
    FROM (
        SELECT {group_keys},
            sum(TotalDuration) FILTER (Type = 'Giai Tri')::BIGINT AS Total_Giai_Tri,
            sum(TotalDuration) FILTER (Type = 'Phim Truyen')::BIGINT AS Total_Phim_Truyen,
            sum(TotalDuration) FILTER (Type = 'The Thao')::BIGINT AS Total_The_Thao,
            sum(TotalDuration) FILTER (Type = 'Thieu Nhi')::BIGINT AS Total_Thieu_Nhi,
            sum(TotalDuration) FILTER (Type = 'Truyen Hinh')::BIGINT AS Total_Truyen_Hinh,
            coalesce(string_agg(DISTINCT Type, '-' ORDER BY Type)
                FILTER (TotalDuration IS NOT NULL), '') AS Taste,
            count(DISTINCT Date) AS ActiveDays
        FROM {source} GROUP BY {group_keys}
    )
)"""


APRIL_PROFILES = profiles("(SELECT * FROM views WHERE month = '202204')")
MAY_PROFILES = profiles("(SELECT * FROM views WHERE month = '202205')")

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

PARSED_LINES = f"""json_lines AS (
    SELECT *, {FILE_DAY} AS day, CASE WHEN json_valid(line) THEN line END AS doc FROM viewing_lines
), parsed_lines AS (
    SELECT line_id, file_name, received_at, day,
        CASE WHEN day IS NULL THEN 'bad_file'
            WHEN regexp_full_match(line, '{_WHITESPACE_PATTERN}*') THEN 'blank'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(doc, '$._source') IS DISTINCT FROM 'OBJECT' THEN 'no_source'
            WHEN coalesce(json_type(doc, '$._source.TotalDuration'), 'NULL') = 'NULL' THEN 'ok'
            WHEN json_type(doc, '$._source.TotalDuration') IN ('BIGINT', 'UBIGINT')
                AND try_cast(doc ->> '$._source.TotalDuration' AS BIGINT) IS NOT NULL THEN 'ok'
            ELSE 'bad_duration' END AS status,
        json_type(doc, '$._id') AS id_type, doc ->> '$._id' AS record_id,
        doc ->> '$._source.Contract' AS Contract, doc ->> '$._source.AppName' AS AppName,
        try_cast(doc ->> '$._source.TotalDuration' AS BIGINT) AS TotalDuration
    FROM json_lines
)"""

CORRECTIONS = f"""{PARSED_LINES}, corrections AS (
    SELECT * FROM parsed_lines WHERE status = 'ok' AND id_type = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, line_id DESC) = 1
)"""

KEYWORD_COUNTS = """counts AS (
    SELECT folder[:6] AS month, user_id, keyword, count(*) AS TotalSearch
    FROM search_log WHERE regexp_matches(folder, '^[0-9]{6}') GROUP BY ALL
)"""

TOP_KEYWORDS = f"""{KEYWORD_COUNTS}, winners AS (
    SELECT * FROM counts QUALIFY row_number() OVER (
        PARTITION BY month, user_id ORDER BY TotalSearch DESC, keyword NULLS LAST) = 1
)"""

COMPARISON = f"""{TOP_KEYWORDS}, comparison AS (
    SELECT user_id, june.keyword AS June_Most_Search, july.keyword AS July_Most_Search
    FROM (SELECT * FROM winners WHERE month = '202206') june
    FULL JOIN (SELECT * FROM winners WHERE month = '202207') july USING (user_id)
)"""

SEARCHES = """searches AS (
    SELECT folder, folder[:6] AS month, searched_at, user_id, trim(keyword, ' ') AS keyword
    FROM search_log WHERE trim(search_log.keyword, ' ') <> ''
)"""

KEYWORD_TRANSITIONS = f"""{SEARCHES}, timed AS (
    SELECT * FROM searches WHERE user_id IS NOT NULL AND searched_at IS NOT NULL
), steps AS (
    SELECT user_id, keyword, lead(keyword) OVER history AS next_keyword FROM timed
    WINDOW history AS (PARTITION BY user_id ORDER BY searched_at, keyword)
    QUALIFY next_keyword <> keyword
        AND lead(searched_at) OVER history <= searched_at + INTERVAL 300 SECONDS
)"""

LISTED_KEYWORDS = """listed AS (
    SELECT DISTINCT trim(keyword, ' ') AS keyword
    FROM keyword_list WHERE trim(keyword_list.keyword, ' ') <> ''
)"""

IS_ENTRY = f"NOT regexp_matches(lower(line), '^{_WHITESPACE_PATTERN}*($|# batch)')"


def split_lines(source: str) -> str:
    """Build a subquery that adds each line's first two fields as untrimmed keyword and category.

    Blank lines and batch headers are skipped.
    """
    field_template = r"""nullif(regexp_replace(string_split(line, '###')[{}], '^"([^"]*)" *$', '\1'), '')"""
    return f"""(
    SELECT *, {field_template.format(1)} AS keyword, {field_template.format(2)} AS category
    FROM {source} WHERE {IS_ENTRY}
)"""


_TRIMMED_COLUMNS = (
    "* REPLACE (trim(keyword, ' ') AS keyword, trim(category, ' ') AS category)"
)

LABEL_ENTRIES = (
    f"entries AS (SELECT {_TRIMMED_COLUMNS} FROM {split_lines('label_lines')})"
)

RESPONSE_ENTRIES = f"""call_lines AS (
    SELECT call_id, finished_at, keywords, unnest(string_split(response, chr(10))) AS line
    FROM response_log WHERE error IS NULL
), call_entries AS (SELECT {_TRIMMED_COLUMNS} FROM {split_lines("call_lines")})"""

HAS_VALID_GENRE = f"keyword <> '' AND list_contains({GENRE_LIST}, category)"

GENRES = f"""{LABEL_ENTRIES}, genres AS (
    SELECT keyword, min(category) AS genre FROM entries WHERE {HAS_VALID_GENRE} GROUP BY keyword
)"""

DICTIONARY = f"""{LABEL_ENTRIES}, dictionary AS (
    SELECT keyword, category FROM entries
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY category NULLS FIRST) = 1
)"""

CATEGORIES = f"""{COMPARISON}, {DICTIONARY}, categories AS (
    SELECT user_id, trim(c.June_Most_Search, ' ') AS June_Most_Search,
        trim(c.July_Most_Search, ' ') AS July_Most_Search,
        june.category AS June_Category, july.category AS July_Category
    FROM comparison c
    LEFT JOIN dictionary june ON june.keyword = trim(c.June_Most_Search, ' ')
    LEFT JOIN dictionary july ON july.keyword = trim(c.July_Most_Search, ' ')
)"""


def normalized_form(keyword: str) -> str:
    unaccented = f"strip_accents(replace(lower({keyword}), 'đ', 'd'))"
    return f"regexp_replace({unaccented}, '[^a-z0-9]', '', 'g')"


def hinted_genre(keyword: str) -> str:
    return f"""CASE WHEN regexp_matches(lower({keyword}), 'vtv|htv|channel') THEN 'TV Channel'
    WHEN regexp_matches(lower({keyword}), 'running|master key|reality') THEN 'Reality Show'
    WHEN regexp_matches(lower({keyword}), 'sex|romantic|love') THEN 'Romance'
    WHEN regexp_matches(lower({keyword}), 'potter|hogwarts') THEN 'Drama' END"""


def stub_model_answer(keyword: str) -> str:
    """Build an expression for the offline stub model's answer, null if the keyword is not sent."""
    return rf"""CASE WHEN {keyword} <> '' AND NOT regexp_matches({keyword}, '[#"\r\n]')
    THEN coalesce({hinted_genre(keyword)}, 'Other') END"""


def trend(previous: str, current: str) -> str:
    return f"""CASE WHEN {previous} IS NULL OR {current} IS NULL THEN 'unknown'
    WHEN {previous} = {current} THEN 'same' ELSE 'changed' END"""
