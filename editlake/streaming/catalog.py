"""Registry of all live views, keyed by name."""

from editlake.streaming.articles import (
    ArticleBursts,
    ArticleTotals,
    HourlyTopArticles,
    PageState,
)
from editlake.streaming.dedup import DeduplicatedEdits
from editlake.streaming.editors import EditorSessions, FirstTimeEditors
from editlake.streaming.followups import NewPageFollowups
from editlake.streaming.traffic import (
    ClosedMinutes,
    EventTimeMinutes,
    MinuteCounts,
    SlidingServerCounts,
    UniqueCounts,
)
from editlake.streaming.view import LiveView
from editlake.streaming.widening import WideSilver

VIEWS: dict[str, type[LiveView]] = {
    view.name: view
    for view in (
        MinuteCounts,
        EventTimeMinutes,
        ClosedMinutes,
        SlidingServerCounts,
        UniqueCounts,
        DeduplicatedEdits,
        WideSilver,
        ArticleTotals,
        PageState,
        HourlyTopArticles,
        ArticleBursts,
        NewPageFollowups,
        EditorSessions,
        FirstTimeEditors,
    )
}
