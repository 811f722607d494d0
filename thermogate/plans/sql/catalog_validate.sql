-- uses: validated_entries
SELECT candidate_id, dataset_id, failed_fields = '' AS valid, failed_fields FROM validated_entries
