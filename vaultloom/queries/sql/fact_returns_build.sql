SELECT * FROM return_facts
