-- However the envelopes arrive, the maintained table ends up as that of one curation over all of them.
-- uses: curate_observations
SELECT * FROM curate_observations
