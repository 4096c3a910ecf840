SELECT payload FROM parsed_log
