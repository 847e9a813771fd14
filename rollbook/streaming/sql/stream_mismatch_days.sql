-- uses: mismatch_days
SELECT report, date, student_id, total_classes, contradicting_classes FROM mismatch_days
