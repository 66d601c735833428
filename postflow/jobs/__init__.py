"""Jobs that move events from requests to the topic, the archive and the serving tables."""
