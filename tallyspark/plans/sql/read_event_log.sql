SELECT value, topic, "partition", "offset", "timestamp" FROM interaction_log
