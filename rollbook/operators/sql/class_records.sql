-- uses: enrolled_class_marks
SELECT * FROM enrolled_class_marks WHERE isodow(date) <= 5
