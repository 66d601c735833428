"""Analytics reports over the event archive and the topic.

Argument naming conventions: ``raw_events`` is the archive as stored, ``events`` is the cleaned
archive (may contain duplicates), and ``posts`` is the latest cleaned event for each post.
"""
