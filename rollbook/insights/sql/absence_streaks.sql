-- uses: absence_spells
SELECT * FROM absence_spells WHERE school_days >= 3
