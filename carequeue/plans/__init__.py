"""Query plans for the extract: screening rules, six stages, and the worklist of referred orders awaiting scheduling."""
