SELECT fetch_id, id,
    field[93892] AS field_93892, field[153473] AS field_153473, field[93889] AS field_93889,
    field[140568] AS field_140568, field[153480] AS field_153480, field[153593] AS field_153593,
    field[140569] AS field_140569, field[106738] AS field_106738, field[95239] AS field_95239,
    field[93890] AS field_93890, field[146754] AS field_146754, field[146010] AS field_146010,
    field[146011] AS field_146011, field[146013] AS field_146013, field[146014] AS field_146014,
    field[74474] AS field_74474, field[158945] AS field_158945, field[140570] AS field_140570,
    field[114747] AS field_114747, field[158591] AS field_158591, field[146029] AS field_146029,
    field[153475] AS field_153475, field[93891] AS field_93891, field[153478] AS field_153478,
    field[153594] AS field_153594, field[178948] AS field_178948, field[92564] AS field_92564
FROM (
    SELECT fetch_id, id, map(ids, list_transform(ids, {{read_custom_field}})) AS field
    FROM ticket_docs, (SELECT list(DISTINCT field_id) AS ids FROM custom_fields)
)
